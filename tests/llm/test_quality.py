import random

import pytest

from plugcast.llm import queries
from plugcast.llm.quality import BASE_COUNTS_SQL, QualityRule, apply_quality_rules
from plugcast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    make_corpus,
    random_text,
    query_documents,
    collect_sorted_rows,
)


def make_sentences(
    count: int, joiner: str = " ", start: str = "The ", end: str = "."
) -> str:
    return joiner.join(
        f"{start}{random_text(seed, 5)} of {random_text(-seed - 1, 5)}{end}"
        for seed in range(count)
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_documents(
        BASE_COUNTS_SQL, read_table(spark, data_dir, "documents")
    )
    assert_same_rows(
        queries.quality_verdicts(spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_counts_match_reference_sql_on_edge_cases(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)
    ]
    edge_cases = [
        None,
        "",
        " \n\t",
        "a " * 8,
        "a " * 9,
        "x\r\nx\nx\r\n \n \n",
        "é 😀 #*$%&|<>\x0b\x0c\x1c\x85",
    ]
    docs = make_corpus(spark, edge_cases + repetitive_texts)
    expected = query_documents(BASE_COUNTS_SQL, docs)
    assert_same_rows(
        apply_quality_rules(docs)
        .select("*", "counts.*")
        .select(*expected.column_names),
        expected,
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    failing_texts = {
        "symbols": make_sentences(8, end="###"),
        "capitals": make_sentences(8).upper(),
        "stop_words": random_text(1, 80),
        "word_length": make_sentences(8, end="x" * 200),
        "words_without_letters": make_sentences(8, end=" 100 200 300 400"),
        "duplicate_lines": make_sentences(8, joiner="\nmenu\nmenu\n"),
        "bullet_lines": make_sentences(8, joiner="\n", start="- the "),
        "ellipsis_lines": make_sentences(8, joiner="\n", end="... "),
    }
    clean_row, *failing_rows = collect_sorted_rows(
        apply_quality_rules(
            make_corpus(spark, [make_sentences(8), *failing_texts.values()])
        )
    )
    assert clean_row["kept"] and not any(
        row["kept"] or row["base_failed"] for row in failing_rows
    )
    assert [row["broken_rules"] for row in failing_rows] == [
        [rule_name] for rule_name in failing_texts
    ]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        ([], [0, 1, 1, 1]),
        ([QualityRule("own", "n_words", low=21, high=21)], [0, 0, 1, 0]),
    ],
)
def test_bounds_are_inclusive_and_base_rules_always_apply(spark, rules, kept):
    docs = make_corpus(
        spark, [random_text(0, num_words) for num_words in (19, 20, 21, 22)]
    )
    assert [
        row["kept"] for row in collect_sorted_rows(apply_quality_rules(docs, rules))
    ] == kept
