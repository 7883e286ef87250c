"""Contract tests for all document operators: edge-case rows, extra columns, empty input and query plans."""

import re

import pytest
from pyspark.sql.functions import lit

from plugcast.llm import credentials, decontamination, line_templates, queries
from plugcast.llm.language import identify_language
from plugcast.llm.licenses import scan_licenses
from plugcast.llm.near_duplicates.groups import near_duplicate_groups
from plugcast.llm.pseudonyms import pseudonymize
from plugcast.llm.quality import apply_quality_rules
from plugcast.runtime import stored
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows

BENCHMARK_ITEM = random_text(1, 30)
# The email address and token at the end of this text are fake test values.
LONG_TEXT = f"{random_text(0, 120_000)}\n{BENCHMARK_ITEM} All rights reserved. jo@example.com token=abcdefgh"
CONFLICTING_COLUMNS = "document kept score spans line tokens start end length count leaf shape digest window found row a.b".split()


def decontaminate(docs):
    return decontamination.flag_contamination(
        docs, make_corpus(docs.sparkSession, [BENCHMARK_ITEM]).toDF("item_id", "text")
    )


def identify(docs):
    return identify_language(
        docs, {"known": random_text(2, 500).encode(), "other": b"xyz"}
    )


def hide(docs):
    return pseudonymize(docs, b"made up")


# Operator -> (SQL expression over its output, expected values for null text, empty text and LONG_TEXT).
CASES = {
    scan_licenses: ("size(licenses)", 0, 0, 1),
    line_templates.drop_recurring_lines: (
        "length(text) + n_lines",
        None,
        0,
        len(LONG_TEXT) + 2,
    ),
    near_duplicate_groups: ("n_shingles", 0, 0, len(LONG_TEXT.split()) - 4),
    hide: ("size(spans)", 0, 0, 1),
    decontaminate: ("contaminated", False, False, True),
    credentials.scan_credentials: ("size(spans)", 0, 0, 1),
    identify: ("lang_pred", "und", "und", "known"),
    apply_quality_rules: ("counts.n_words", 0, 0, len(LONG_TEXT.split())),
}


@pytest.mark.parametrize("operator", CASES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, operator):
    metric_expr, expected_null, expected_empty, expected_long = CASES[operator]
    docs = make_corpus(
        spark, [LONG_TEXT, None, "", LONG_TEXT, LONG_TEXT], ids=[None, 1, 2, 3, 3]
    )
    result = operator(docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))))
    actual = [
        tuple(row.values())
        for row in collect_sorted_rows(result.selectExpr("doc_id", metric_expr))
    ]
    assert actual == [
        (None, expected_long),
        (1, expected_null),
        (2, expected_empty),
        (3, expected_long),
        (3, expected_long),
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert "text" not in result.columns or set(CONFLICTING_COLUMNS) <= set(
        result.columns
    )


def test_packing_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = make_corpus(
        spark, ["a", None, "", LONG_TEXT, LONG_TEXT], ids=[None, 1, 2, 3, 3]
    )
    rows = collect_sorted_rows(
        queries.packing_manifest(
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        )
    )
    assert [(row["doc_id"], row["length"]) for row in rows[:3]] == [
        (None, 2),
        (1, 1),
        (2, 1),
    ]
    assert (
        sum(row["length"] for row in rows[3:])
        == 2 * max(row["start"] + row["length"] for row in rows)
        > 240_000
    )
    assert len({(row["sequence_id"], row["offset"]) for row in rows}) == len(rows)


@pytest.mark.parametrize("operator", [*CASES, queries.packing_manifest])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator", [scan_licenses, hide, identify, apply_quality_rules]
)
def test_per_document_operators_do_not_shuffle(spark, data_dir, capsys, operator):
    plan = explain_plan(
        operator(spark.read.parquet(f"{data_dir}/documents.parquet")), capsys
    )
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1


@pytest.mark.parametrize(
    "operator",
    [
        line_templates.drop_recurring_lines,
        decontaminate,
        credentials.scan_credentials,
        apply_quality_rules,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, data_dir, capsys, monkeypatch, operator
):
    def explain_and_store(df, label):
        df.explain()
        return stored(df, label)

    monkeypatch.setattr(line_templates, "stored", explain_and_store)
    for module in (line_templates, decontamination, credentials):
        for checkpoint_func_name in ("checkpoint", "lookup_table"):
            monkeypatch.setattr(
                module, checkpoint_func_name, lambda df: df, raising=False
            )
    plan = explain_plan(
        operator(spark.read.parquet(f"{data_dir}/documents.parquet")), capsys
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
