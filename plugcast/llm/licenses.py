"""Detect licence texts and notices in documents.

Templates are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) and stored in an inverted
index. Where enough of a template's fingerprints match on nearby diagonals, a banded alignment measures its coverage.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from plugcast.llm.alignment import MATCH, Alignment, align
from plugcast.llm.batches import iter_text_slices
from plugcast.llm.documents import add_struct_fields
from plugcast.llm.license_templates import GRANTS, TEMPLATES

# Any GRAM + WINNOW - 1 consecutive words of a template contain at least one of its fingerprints.
GRAM, WINNOW = 3, 3
# Maximum distance, in words, that an alignment may deviate from the diagonals of its seed fingerprints.
ALIGNMENT_BAND = 12
# Minimum fraction of a template's fingerprints that a region must contain to be aligned.
MIN_SEED_RATIO = 0.15
# In shorter templates a single word, such as a version, determines the licence, so all non-filler words must match.
NOTICE_WORDS = 20
# Words in a notice that identify neither the licence name nor its version.
FILLER_WORDS = frozenset(
    "a an the terms and conditions of license licence version ver v international".split()
)
MAX_TEMPLATE_CHARS = 16 << 20

# The "v" in "v2.0" is a separate token.
_WORD_PATTERN = re.compile(r"[vV](?=\d)|[^\W_]+")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license_id": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add a `licenses` column listing the matches of `templates`, (licence id, text) pairs, in document order.

    Each match has `license_id`, `coverage` (the fraction of template words matched), and `start` and `end` offsets
    (code points, end exclusive). A match must cover `min_coverage` of the template, or of its grant clause for a
    built-in licence text. Case, punctuation, comment markers and line breaks are ignored. Short notices must match
    word for word, except for `FILLER_WORDS`. When matches overlap, the highest alignment score wins; ties are broken
    by higher coverage, then by template order.

    Null or empty text has no matches. Duplicate rows, null ids, extra columns and empty inputs follow the package
    conventions. No shuffle is needed: the index is sent to every task, so its size is validated first.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Expected at most {MAX_TEMPLATE_CHARS} characters of templates"
        )
    index = TemplateIndex(templates, min_coverage)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                index.scan(text)
                for chunk in iter_text_slices(texts)
                for text in chunk.to_pylist()
            ],
            _MATCHES_TYPE,
        )

    return add_struct_fields(docs, struct(scan("text").alias("licenses")))


def winnow(words: Sequence[str]) -> set[int]:
    """Return the start position of the minimum-hash n-gram in each sliding window, taking the rightmost on ties."""
    hashes = [zlib.crc32(" ".join(ngram).encode()) for ngram in _ngrams(words)]
    width = min(WINNOW, len(hashes))
    windows = (
        range(start + width - 1, start - 1, -1)
        for start in range(len(hashes) - width + 1)
    )
    return {min(window, key=hashes.__getitem__) for window in windows}


class Notice:
    """A short template whose `required` words must appear in order, separated only by filler words."""

    def __init__(self, words: Sequence[str]):
        # A single word would cause false positives, so fillers are required too if there is at most one other word.
        self._fillers = (
            FILLER_WORDS
            if sum(word not in FILLER_WORDS for word in words) > 1
            else frozenset()
        )
        positions = [pos for pos, word in enumerate(words) if word not in self._fillers]
        self.required = [words[pos] for pos in positions]
        self._before = words[: positions[0]]
        self._after = words[positions[-1] + 1 :]

    def match(self, words: Sequence[str], start: int) -> Alignment | None:
        """Match the notice with its first required word at `start`, including any leading and trailing fillers."""
        end = start
        for required_word in self.required:
            while end < len(words) and words[end] in self._fillers:
                end += 1
            if end == len(words) or words[end] != required_word:
                return None
            end += 1
        n_leading = _common_prefix_length(
            self._before[::-1], words[max(start - len(self._before), 0) : start][::-1]
        )
        n_trailing = _common_prefix_length(
            self._after, words[end : end + len(self._after)]
        )
        n_matched = len(self.required) + n_leading + n_trailing
        return Alignment(
            MATCH * n_matched, n_matched, start - n_leading, end + n_trailing
        )


class TemplateIndex:
    """An inverted index that maps fingerprints to their positions in the templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._min_coverage = min_coverage
        self._ids = [license_id for license_id, _ in templates]
        self._templates = [_tokenize(text) for _, text in templates]
        self._lengths = [len(words) for words in self._templates]
        self._owners = list(range(len(templates)))
        for template_idx, (_, text) in enumerate(templates):
            if text in GRANTS:
                self._templates.append(_tokenize(GRANTS[text]))
                self._owners.append(template_idx)
        self._postings = defaultdict(list)
        self._min_seeds = {}
        self._notices = defaultdict(list)
        for template_idx, words in enumerate(self._templates):
            if len(words) < GRAM:
                raise ValueError(
                    f"A template of {self._ids[template_idx]} has fewer than {GRAM} words"
                )
            if len(words) < NOTICE_WORDS:
                notice = Notice(words)
                self._notices[notice.required[0]].append((template_idx, notice))
                continue
            positions = winnow(words)
            self._min_seeds[template_idx] = len(positions) * MIN_SEED_RATIO
            for pos in positions:
                self._postings[tuple(words[pos : pos + GRAM])].append(
                    (template_idx, pos)
                )

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        words = _tokenize(text)
        candidates = [*self._quoted(words), *self._named(words)]
        if not candidates:
            return []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        covered = set()
        matches = []
        for alignment, coverage, template_idx in sorted(
            candidates, key=lambda c: (-c[0].score, -c[1], c[2])
        ):
            if covered.isdisjoint(word_range := range(alignment.start, alignment.end)):
                covered.update(word_range)
                matches.append(
                    (
                        self._ids[template_idx],
                        coverage,
                        spans[word_range[0]][0],
                        spans[word_range[-1]][1],
                    )
                )
        return sorted(matches, key=lambda match: match[2])

    def _quoted(self, words: Sequence[str]) -> Iterator[tuple[Alignment, float, int]]:
        """Yield (alignment, coverage, template index) for long templates. Grant clauses count toward their full text."""
        if self._postings.keys().isdisjoint(_ngrams(words)):
            return
        for template_idx, low, high in self._candidates(words):
            alignment = align(
                self._templates[template_idx],
                words,
                low - ALIGNMENT_BAND,
                high + ALIGNMENT_BAND,
            )
            parent_idx = self._owners[template_idx]
            if (
                alignment.matched / len(self._templates[template_idx])
                >= self._min_coverage
            ):
                yield alignment, alignment.matched / self._lengths[
                    parent_idx
                ], parent_idx

    def _named(self, words: Sequence[str]) -> Iterator[tuple[Alignment, float, int]]:
        """Yield (alignment, coverage, template index) for short notices."""
        if self._notices.keys().isdisjoint(words):
            return
        for pos, word in enumerate(words):
            for template_idx, notice in self._notices.get(word, ()):
                if alignment := notice.match(words, pos):
                    yield alignment, 1.0, template_idx

    def _candidates(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (template index, min diagonal, max diagonal) for each cluster with enough fingerprint hits."""
        seeds = defaultdict(list)
        for doc_pos, ngram in enumerate(_ngrams(words)):
            for template_idx, template_pos in self._postings.get(ngram, ()):
                seeds[template_idx].append((doc_pos - template_pos, template_pos))
        for template_idx, hits in seeds.items():
            for cluster in _cluster_hits(
                sorted(hits), width=len(self._templates[template_idx]) // 2
            ):
                if (
                    len({template_pos for _, template_pos in cluster})
                    >= self._min_seeds[template_idx]
                ):
                    yield template_idx, cluster[0][0], cluster[-1][0]


def _tokenize(text: str) -> list[str]:
    # The dotted capital I is the only letter that expands to two characters when lowercased.
    return _WORD_PATTERN.findall(text.replace("İ", "I").lower())


def _common_prefix_length(first: Sequence[str], second: Sequence[str]) -> int:
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


def _ngrams(words: Sequence[str]) -> Iterable[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(GRAM)))


def _cluster_hits(
    hits: list[tuple[int, int]], width: int
) -> list[list[tuple[int, int]]]:
    """Split hits, sorted by diagonal, into clusters at most `width` wide to separate consecutive occurrences."""
    clusters = [[hits[0]]]
    for hit in hits[1:]:
        if hit[0] - clusters[-1][0][0] > width:
            clusters.append([])
        clusters[-1].append(hit)
    return clusters
