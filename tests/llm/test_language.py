import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from plugcast.llm import queries
from plugcast.llm.language import (
    PADDING_BYTE,
    PhraseCounter,
    identify_language,
    learn_references,
)
from plugcast.sources.tables import read_table
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows

SYLLABLES = {
    "latin": "ba be bo da de di",
    "greek": "κα λο μη νε ρω",
    "han": "山 水 日 月 木 火",
}


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count, start = 0, 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        count, start = count + 1, start + length
    return count


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counter_matches_brute_force(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"abc", k=seed * 60))
    texts = [
        bytes(rng.choices(b"aaabbbcccz", k=rng.randint(0, 50))) for _ in range(50)
    ] + [reference[:50]]
    blocks = np.array(
        [list(text.ljust(50, bytes([PADDING_BYTE]))) for text in texts], np.uint8
    ).T
    assert PhraseCounter(reference).count(blocks).tolist() == [
        count_phrases_brute_force(text, reference) for text in texts
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = collect_sorted_rows(queries.predicted_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 < row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, collect_sorted_rows(docs))
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.95

    is_held_out = col("doc_id").isin([row["doc_id"] for row in rows if row["held_out"]])
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    ).repartition(5)
    rerun_rows = collect_sorted_rows(queries.add_predicted_language(mislabelled_df))
    assert [(row["lang_pred"], row["score"]) for row in rerun_rows] == [
        (row["lang_pred"], row["score"]) for row in rows
    ]


def test_sampling_is_independent_of_partitioning_and_pool_count(spark, monkeypatch):
    labelled_df = make_corpus(
        spark, [random_text(n, 40) for n in range(200)]
    ).withColumn("lang", lit("only"))
    expected = learn_references(labelled_df.coalesce(1), sample_documents=7)
    monkeypatch.setattr("plugcast.llm.language.SAMPLE_POOLS", 3)
    assert learn_references(labelled_df.repartition(11), sample_documents=7) == expected


def test_supports_non_latin_scripts_and_scores_full_text(spark):
    samples = [
        (n, random_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    samples += [
        (0, "b", "tiny"),
        (1, None, "void"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
    ]
    references = learn_references(
        spark.createDataFrame(samples, "doc_id long, text string, lang string"), 10, 100
    )
    assert (
        set(references) == {*SYLLABLES, "tiny"} and len(references["latin"]) <= 10 * 102
    )

    texts = [random_text(99, 12, syllables).upper() for syllables in SYLLABLES.values()]
    texts += [
        f"{random_text(7, 2000, SYLLABLES['latin'])} {random_text(7, 6000, SYLLABLES['greek'])}",
        "12 + 3 = 15 😀",
    ]
    predictions = [
        row["lang_pred"]
        for row in collect_sorted_rows(
            identify_language(make_corpus(spark, texts), references)
        )
    ]
    assert predictions == [*SYLLABLES, "greek", "und"]


@pytest.mark.parametrize(
    ("references", "verdict"),
    [({"b": b"same", "a": b"same"}, ("a", 0.5)), ({}, ("und", 0.0))],
)
def test_handles_ties_and_missing_references(spark, references, verdict):
    assert identify_language(make_corpus(spark, ["word"]), references).select(
        "lang_pred", "score"
    ).collect() == [verdict]
