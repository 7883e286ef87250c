import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plugcast.llm import queries
from plugcast.llm.packing import assemble_sequences, best_two_fit, pack_chunks
from plugcast.llm.tokenizing import tokenize_and_chunk, tokenizer_path
from plugcast.sources.tables import read_table
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows


def expected_chunks(
    texts: list[str | None], tokenizer_file: str, chunk_size: int
) -> dict[tuple[int, int, int], bytes]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_file)))
    tokenized_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    return {
        (doc_id, start // chunk_size, start): np.array(
            ids[start : start + chunk_size], "<u4"
        ).tobytes()
        for doc_id, ids in enumerate(tokenized_docs)
        for start in range(0, len(ids), chunk_size)
    }


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available_space = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair)):
                current_bin.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def count_contiguous_sequences(rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_best_two_fit_replaces_smallest_chunk_with_better_fitting_pair():
    assert list(best_two_fit({6: 1, 3: 1, 2: 2}, 10)) == [
        ({6: 1, 2: 2}, 1),
        ({3: 1}, 1),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_reference_bin_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=80)
    patterns = best_two_fit(Counter(lengths), 40)
    bins = [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]
    assert bins == reference_bin_packing(lengths, 40)


def test_query_packs_all_tokens_with_minimal_padding(spark, data_dir):
    texts = [
        row["text"]
        for row in collect_sorted_rows(read_table(spark, data_dir, "documents"))
    ]
    rows = collect_sorted_rows(queries.packed_pieces(spark, data_dir))
    expected = {
        key: (len(ids) // 4, zlib.crc32(ids))
        for key, ids in expected_chunks(texts, queries.TOKENIZER_FILE, 2048).items()
    }
    assert {
        (r["doc_id"], r["piece"], r["start"]): (r["length"], r["ids_crc32"])
        for r in rows
    } == expected
    assert (
        count_contiguous_sequences(rows, 2048)
        < sum(row["length"] for row in rows) / 2048 + 2
    )


@pytest.mark.parametrize("tokenizer", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, tokenizer):
    rng = random.Random(0)
    symbols = [
        *"aAbΣİß.,!'s1 \n\t\x0b\x1c\x85 ́ 😀中",
        "<|endoftext|>",
        "'ll",
        "the",
        " word",
    ]
    texts = [
        None,
        "",
        " ",
        "a " * 15,
        "a " * 16,
        *("".join(rng.choices(symbols, k=60)) for _ in range(300)),
    ]
    rows = collect_sorted_rows(
        tokenize_and_chunk(make_corpus(spark, texts), tokenizer_path(tokenizer), 16)
    )
    assert {
        (r["doc_id"], r["piece"], r["start"]): r["token_ids"] for r in rows
    } == expected_chunks(texts, tokenizer, 16)


def test_sequences_contain_assigned_chunks_regardless_of_partitioning(spark):
    docs = make_corpus(
        spark, [random_text(seed % 40, seed % 23) for seed in range(150)] + [""] * 100
    )
    chunks_df = tokenize_and_chunk(docs, tokenizer_path(queries.TOKENIZER_FILE), 32)
    packed_df = pack_chunks(
        chunks_df.withColumns({"rank": lit("mine"), "offset": lit("old")}), 32
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    rows = collect_sorted_rows(packed_df)
    assert count_contiguous_sequences(rows, 32) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["token_ids"])
        for row in rows
    )
    assert sorted(packed_df.drop("rank").collect()) == sorted(
        pack_chunks(chunks_df.repartition(7), 32).collect()
    )


def test_oversized_chunk_raises_error(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
