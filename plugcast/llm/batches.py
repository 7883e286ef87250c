"""Helpers for processing Arrow batches of text inside tasks."""

import ctypes
import platform
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

SLICE_BYTES = 2 << 20


def release_memory_after(results: Iterator[T]) -> Iterator[T]:
    """Yield a task's `results`, then release freed memory to the operating system.

    Python workers are reused across tasks, so their allocators would otherwise retain it through all later stages.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about `slice_bytes` bytes to bound a task's working memory.

    Individual texts are never split, and nulls become empty strings.
    """
    texts = pc.fill_null(texts, "")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the dictionary-encoded words and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans two batches, yielding each batch with its group offsets.

    For many small groups this is far cheaper than `applyInArrow`, which sends each group separately.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        group_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(group_starts) > 1:
            yield batch.slice(0, group_starts[-1]), group_starts
        remainder = batch.slice(group_starts[-1])
    if remainder is not None and len(remainder):
        yield remainder, np.array([0, len(remainder)])
