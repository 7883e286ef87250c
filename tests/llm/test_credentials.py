"""Tests for credential scanning. All credentials are fake test values."""

import hashlib
import random
import re

from plugcast.llm import queries
from plugcast.llm.credentials import STRONG_SPANS_SQL, scan_credentials
from plugcast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.samples import make_corpus, query_documents, collect_sorted_rows

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "Xy7" * 12
HEX = "0123456789abcdef" * 2


def high_confidence_spans(text: str) -> list[tuple[int, int, str]]:
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    spans = [
        (*match.span(1), kind)
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_credentials(
    spark, texts: list[str], **options
) -> list[list[tuple[str, str]]]:
    rows = collect_sorted_rows(scan_credentials(make_corpus(spark, texts), **options))
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]]
        for text, row in zip(texts, rows)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_documents(
        STRONG_SPANS_SQL, read_table(spark, data_dir, "documents")
    )
    assert_same_rows(queries.credential_spans(spark, data_dir).drop("spans"), expected)


def test_high_confidence_spans_match_regex_search(spark):
    fragments = [
        "token=",
        "Secret' : \"",
        "API_KEY:",
        "ſecret=",
        "abc",
        ACCESS,
        "AKIA1",
        HEX,
        HEX[:20],
        " ",
        "\n\n",
        "😀é",
    ]
    rng = random.Random(0)
    texts = [
        "token=token: abcdefghij",
        *("".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(200)),
    ]
    for text, row in zip(
        texts, collect_sorted_rows(scan_credentials(make_corpus(spark, texts)))
    ):
        assert [
            (s["start"], s["end"], s["kind"]) for s in row["spans"] if not s["weak"]
        ] == high_confidence_spans(text)


def test_low_confidence_spans_require_nearby_complementary_span_in_same_scope(spark):
    expected = {
        f"just {RANDOM} alone": [],
        f"{RANDOM} and {RANDOM}": [],
        "user: reader at https://example.com": [],
        f"{ACCESS}\n{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS)],
        "[one]\nuser=reader\n[two]\npwd=abc!": [],
        "host=db.example\npwd=abc!": [
            ("endpoint", "db.example"),
            ("passphrase", "abc!"),
        ],
        "sql://reader:ab!c@db.example:5432/x": [
            ("account", "reader"),
            ("passphrase", "ab!c"),
            ("endpoint", "db.example:5432"),
        ],
        "user=reader password=abcdefgh": [
            ("account", "reader"),
            ("assign", "abcdefgh"),
        ],
    }
    assert detect_credentials(spark, list(expected)) == list(expected.values())


def test_reach_is_max_gap_between_spans(spark):
    texts = [
        first + " " * gap + second
        for gap in (50, 51)
        for first, second in ((ACCESS, RANDOM), (RANDOM, ACCESS))
    ]
    assert [len(spans) for spans in detect_credentials(spark, texts, reach=50)] == [
        2,
        2,
        1,
        1,
    ]


def test_reports_all_spans_in_large_credential_dump(spark):
    assert detect_credentials(spark, [f"{ACCESS} {RANDOM}\n" * 5000]) == [
        [("access", ACCESS), ("random", RANDOM)] * 5000
    ]


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        f'😀 token = "{HEX}"': "assign:2:43,hex:11:43",
        f"{HEX}api_key:{ACCESS}": "hex:0:33,assign:32:60,access:40:60",
        "PASSWORD = abcdefg": "",
        None: "",
    }
    docs = make_corpus(spark, expected)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.credential_spans(spark, str(tmp_path))
    expected_rows = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
    assert [
        (row["spans"], row["base_sha256"]) for row in collect_sorted_rows(result_df)
    ] == expected_rows
    assert_same_rows(result_df.drop("spans"), query_documents(STRONG_SPANS_SQL, docs))
