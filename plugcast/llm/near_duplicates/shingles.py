"""Compute shingle sets and MinHash signatures for text columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from plugcast.llm.batches import (
    lengths_to_offsets,
    iter_text_slices,
    split_words,
    release_memory_after,
)
from plugcast.runtime import SEED

# Number of two-byte MinHash values per signature.
SIGNATURE_LENGTH = 128
MINHASH_BYTES = 2
_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return the 64-bit hashes of a text's distinct `shingle_size`-word shingles, after ASCII lowercasing.

    A shorter text yields a single shingle containing all its words. Null text or text without words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            hashes
            for chunk in iter_text_slices(texts)
            for hashes in _compute_shingle_sets(chunk, shingle_size)
        ]
        values = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).view(np.int64)
        return pa.ListArray.from_arrays(
            pa.array(
                lengths_to_offsets([len(hashes) for hashes in shingle_sets]), pa.int32()
            ),
            values,
        )

    @arrow_udf("array<long>")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(shingle_batch, batches))

    return shingle_udf(text)


def minhash_sketch(text: Column, shingle_size: int) -> Column:
    """Return a struct with the size (`n_shingles`), 128-bit `digest` and MinHash `signature` of the `shingle_set`."""
    multipliers = np.random.default_rng(SEED).integers(
        1 << 32, size=(SIGNATURE_LENGTH, 1), dtype=np.uint32
    ) | np.uint32(1)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                _compute_minhash_signature(hashes, multipliers),
            )
            for chunk in iter_text_slices(texts)
            for hashes in _compute_shingle_sets(chunk, shingle_size)
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "n_shingles": pa.int64(),
                    "digest": pa.binary(),
                    "signature": pa.binary(),
                }
            ),
        )

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(sketch_batch, batches))

    return sketch_udf(text)


def _extend_shingle_hashes(
    shingle_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = (shingle_hashes ^ word_hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]
    # ngram_hashes[n][i] is the hash of the n-gram starting at word i.
    ngram_hashes = [np.zeros(len(word_hashes) + 1, np.uint64)]
    for n in range(shingle_size):
        ngram_hashes.append(
            _extend_shingle_hashes(ngram_hashes[-1][:-1], word_hashes[n:])
        )
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        n = min(shingle_size, end - start)
        sorted_hashes = np.sort(ngram_hashes[n][start : end - n + 1 if n else start])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def _compute_minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature: each multiplier defines a permutation, and the low 16 bits of its minimum are kept."""
    values = shingles.astype(np.uint32)
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint16).tobytes()
