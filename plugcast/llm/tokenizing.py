"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from plugcast.llm.batches import iter_text_slices, split_words, release_memory_after

TOKEN_BYTES = 4
MAX_CACHED_WORDS = 700_000
# Latin, Greek and Cyrillic letters, and the punctuation that commonly follows a word.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = ".,;:!?)#$%&*"


def tokenizer_path(name: str) -> Path:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into chunks of `max_tokens` plus a remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and
    `token_ids` as little-endian unsigned 32-bit integers. `tokenizer_file` is a `tokenizers` library file; its
    content is shipped to executors in the task closure.

    Null or empty text produces one chunk containing only `eos_id`. Duplicate rows and rows with null ids each
    produce their own chunks, extra columns are dropped, and empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(TOKEN_BYTES, "little")
    chunk_size_bytes = max_tokens * TOKEN_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder, row_offset = encoder or Encoder(tokenizer_json), 0
            for texts in iter_text_slices(batch["text"]):
                encoded_docs = [ids + eos_bytes for ids in encoder.encode(texts)]
                chunk_positions = [
                    (row, start)
                    for row, ids in enumerate(encoded_docs)
                    for start in range(0, len(ids), chunk_size_bytes)
                ]
                chunks = [
                    encoded_docs[row][start : start + chunk_size_bytes]
                    for row, start in chunk_positions
                ]
                row_indices, byte_offsets = (
                    np.array(chunk_positions, np.int64).reshape(-1, 2).T
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices + row_offset),
                        "piece": pa.array(byte_offsets // chunk_size_bytes, pa.int32()),
                        "start": pa.array(byte_offsets // TOKEN_BYTES),
                        "length": pa.array(
                            [len(chunk) // TOKEN_BYTES for chunk in chunks], pa.int64()
                        ),
                        "token_ids": pa.array(chunks, pa.binary()),
                    }
                )
                row_offset += len(texts)

    texts = docs.select("doc_id", "text")
    id_type = texts.schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(
        lambda batches: release_memory_after(tokenize_batches(batches)), schema
    )


class Encoder:
    """Encodes texts as token ids packed into bytes.

    A tokenizer that discards whitespace encodes a word the same way in any context. In that case each distinct
    word is tokenized once and cached, which is several times faster. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        probe = " It's  12 ́été,\n\n- (abcdefghijklmnopqrstuvwxyz)\t3 's\x0b\x0c\r end "
        self._by_word = self._encode_each([probe]) == [
            b"".join(self._encode_each(probe.split()))
        ]
        self._spellings = self._letter_spellings() if self._by_word else {}
        self._plain_word = re.compile(
            f"([{''.join(map(chr, self._spellings)) or ' '}]+)([{PUNCTUATION}]*)"
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words, offsets = split_words(texts)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(self._encode_words(distinct_words), pa.large_binary()).take(
            words.indices
        )
        _, word_starts, data = ids.buffers()
        text_offsets = np.frombuffer(word_starts, np.int64, len(ids) + 1)[
            offsets
        ].tolist()
        return [
            data[start:end].to_pybytes()
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        cache = self._known
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        fast_path_ids = [cache.get(word) or self._encode_plain(word) for word in words]
        missing_words = [word for word, ids in zip(words, fast_path_ids) if ids is None]
        cache.update(zip(missing_words, self._encode_each(missing_words)))
        return [ids or cache[word] for word, ids in zip(words, fast_path_ids)]

    def _encode_plain(self, word: str) -> bytes | None:
        """Encode letters plus trailing punctuation directly with the model, or return None for any other word.

        This skips normalization and pre-tokenization, which are the most expensive steps.
        """
        if not (match := self._plain_word.fullmatch(word)):
            return None
        ids = b""
        for part in filter(None, match.groups()):
            if part not in self._known:
                self._known[part] = self._apply_model(part.translate(self._spellings))
            ids += self._known[part]
        return ids

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter to its normalized, pre-tokenized form, or return {} if the fast path fails a probe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not (normalizer and pre_tokenizer):
            return {}
        splits = {
            letter: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            for letter in LETTERS
        }
        char_map = {
            ord(letter): parts[0][0][1:-1]
            for letter, parts in splits.items()
            if len(parts) == 1
        }
        probes = [
            ("".join(map(chr, char_map)), PUNCTUATION),
            *(("The", char * 2) for char in PUNCTUATION),
        ]
        fast_path_ids = [
            self._apply_model(word.translate(char_map)) + self._apply_model(suffix)
            for word, suffix in probes
        ]
        return (
            char_map
            if fast_path_ids
            == self._encode_each([word + suffix for word, suffix in probes])
            else {}
        )

    def _apply_model(self, word: str) -> bytes:
        return array(
            "I", [token.id for token in self._tokenizer.model.tokenize(word)]
        ).tobytes()

    def _encode_each(self, texts: list[str], batch_size: int = 2000) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]
