"""Banded local alignment of two word sequences."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment in which `matched` template words match within the document's word range [`start`, `end`)."""

    score: int
    matched: int
    start: int
    end: int


def align(
    template: Sequence[str], words: Sequence[str], min_offset: int, max_offset: int
) -> Alignment:
    """Return the best Smith-Waterman alignment, pairing template word i only with words i + `min_offset` to i + `max_offset`."""
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(words))):
            score, matched, start = prev_row.get(j - 1, (0, 0, j))
            is_match = words[j] == template_word
            diagonal = (
                score + (MATCH if is_match else MISMATCH),
                matched + is_match,
                start,
            )
            score, matched, start = max(
                prev_row.get(j, empty_cell), row.get(j - 1, empty_cell)
            )
            cell = max(diagonal, (score + GAP, matched, start))
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, j + 1)
        prev_row = row
    return best
