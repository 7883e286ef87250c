"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. More similar
languages need fewer phrases. A suffix automaton of the reference matches each phrase with one transition per byte.
"""

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    substring,
    xxhash64,
)

from plugcast.llm.batches import (
    lengths_to_offsets,
    iter_text_slices,
    release_memory_after,
)
from plugcast.llm.documents import add_struct_fields
from plugcast.runtime import collect_at_most

UNDETERMINED = "und"
# Parsing is vectorized across blocks of this many bytes, so a phrase also ends at a block boundary.
BLOCK_SIZE = 256
# Fixed cost per phrase, on top of encoding its offset in the reference. Prevents a bias towards very short references.
PHRASE_OVERHEAD_BITS = 8
PADDING_BYTE = 0xFF
# Per-task samples are reduced in this many buckets before the final merge, so no single task receives them all.
SAMPLE_POOLS = 1024


def learn_references(
    labelled_df: DataFrame,
    sample_documents: int = 300,
    excerpt_chars: int = 200,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a reference text for each `lang` value from a bounded sample of `labelled_df`.

    For each language, an excerpt of `excerpt_chars` characters is taken from up to `sample_documents` documents.
    Documents and offsets are chosen by hash, so the sample is independent of row order, and each task keeps only
    its top-ranked rows before the shuffle. Rows with a null language or no letters are ignored. Raises an error
    if there are more than `max_languages` languages.
    """
    sample_hash = xxhash64("doc_id", "text")
    start = (
        pmod(sample_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample_df = (
        labelled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            sample_hash.alias("draw"),
            substring("text", start, excerpt_chars).alias("excerpt"),
        )
        .withColumn("pool", spark_partition_id() % SAMPLE_POOLS)
        .transform(_sample_excerpts, sample_documents, within=["lang", "pool"])
        .transform(_sample_excerpts, sample_documents, within=["lang"])
        .groupBy("lang")
        .agg(concat_ws(" ", sort_array(collect_set("excerpt"))))
    )
    rows = collect_at_most(sample_df, max_languages, "languages")
    return {lang: _normalize_texts(pa.array([text]))[0] for lang, text in sorted(rows)}


def identify_language(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from the text alone without a shuffle.

    Each language's phrase count is weighted by its cost in bits per phrase, which makes references of different
    lengths comparable. The language with the lowest weighted count is predicted, with ties broken by name. The
    score is its normalized likelihood, where each additional phrase halves a language's likelihood.

    Text that is null or has no letters gets `und` with score 0, as does all text if there are no references.
    Duplicate rows, null IDs, other columns and empty input follow the conventions of this package.
    """
    languages = sorted(references)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = None
        for texts in batches:
            counters = counters or {
                language: PhraseCounter(references[language]) for language in languages
            }
            yield pa.concat_arrays(
                [
                    _predict(text_slice, counters)
                    for text_slice in iter_text_slices(texts)
                ]
            )

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(predict_batches(batches))

    return add_struct_fields(docs, predict("text"))


class PhraseCounter:
    """Counts phrases using a reference text's suffix automaton, whose transition table restarts at each phrase end."""

    def __init__(self, reference: bytes):
        self.bits_per_phrase = math.log2(len(reference) + 1) + PHRASE_OVERHEAD_BITS
        alphabet = sorted(set(reference))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        num_symbols = len(alphabet) + 2
        self._symbol_of = np.full(256, unknown_symbol, np.int32)
        self._symbol_of[alphabet] = range(len(alphabet))
        self._symbol_of[PADDING_BYTE] = padding_symbol

        # Add a reset state with no transitions, entered after a byte that is not in the reference. Every block starts there.
        transitions = _build_suffix_automaton(
            self._symbol_of[np.frombuffer(reference, np.uint8)].tolist(), num_symbols
        )
        reset_state = len(transitions) // num_symbols
        transitions.extend([0] * num_symbols)
        table = np.frombuffer(transitions, np.int32).reshape(-1, num_symbols)
        is_mismatch = table == 0
        np.copyto(
            table, np.where(is_mismatch[0], reset_state, table[0]), where=is_mismatch
        )
        table[:, padding_symbol], is_mismatch[:, padding_symbol] = reset_state, False
        # Each entry packs the next state's row offset with a flag in the lowest bit that marks the start of a phrase.
        table *= num_symbols * 2
        table += is_mismatch
        self._start = reset_state * num_symbols
        self._table = table.ravel()

    def count(self, blocks: np.ndarray) -> np.ndarray:
        """Return the number of phrases in each column of a byte matrix."""
        row_offsets = np.full(blocks.shape[1], self._start, np.int32)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for next_bytes in blocks:
            entries = self._table.take(row_offsets + self._symbol_of.take(next_bytes))
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return phrase_counts


def _sample_excerpts(excerpts: DataFrame, count: int, within: list[str]) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*within).orderBy("draw"))
    return excerpts.withColumn("rank", rank).where(col("rank") <= count).drop("rank")


def _build_suffix_automaton(symbols: list[int], num_symbols: int) -> array:
    """Return a flat transition table with the next state at index `state * num_symbols + symbol`.

    State 0 is the initial state; an entry of 0 means there is no transition.
    """
    empty_row = array("i", [0] * num_symbols)
    transitions = empty_row[:]
    suffix_links = array("i", [-1])
    lengths = array("i", [0])
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        transitions += empty_row
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and not transitions[state * num_symbols + symbol]:
            transitions[state * num_symbols + symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state * num_symbols + symbol]
        if lengths[next_state] == lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(suffix_links)
        transitions += transitions[
            next_state * num_symbols : (next_state + 1) * num_symbols
        ]
        suffix_links.append(suffix_links[next_state])
        lengths.append(lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state * num_symbols + symbol] == next_state:
            transitions[state * num_symbols + symbol], state = (
                clone,
                suffix_links[state],
            )
    return transitions


# Map ASCII digits, punctuation and whitespace to spaces, since they carry little information about the language.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase UTF-8, padded with spaces so the first and last words also have word boundaries."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        (b" %b " % text.translate(_LETTERS_ONLY_TABLE)).replace(b"  ", b" ")
        for text in lowered
    ]


def _predict(texts: pa.Array, counters: Mapping[str, PhraseCounter]) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if counters and has_letter.any():
        padded = [
            text + bytes([PADDING_BYTE]) * (-len(text) % BLOCK_SIZE)
            for text in _normalize_texts(texts.filter(has_letter))
        ]
        blocks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_SIZE).T.copy()
        )
        block_offsets = lengths_to_offsets(
            [len(text) // BLOCK_SIZE for text in padded]
        )[:-1]
        costs = np.array([counter.bits_per_phrase for counter in counters.values()])
        phrase_counts = np.stack(
            [
                np.add.reduceat(counter.count(blocks), block_offsets)
                for counter in counters.values()
            ],
            1,
        )
        phrase_counts = phrase_counts * (costs / costs.mean())
        predictions[has_letter] = np.array(list(counters), object)[
            phrase_counts.argmin(axis=1)
        ]
        scores[has_letter] = 1 / np.exp2(
            phrase_counts.min(axis=1, keepdims=True) - phrase_counts
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )
