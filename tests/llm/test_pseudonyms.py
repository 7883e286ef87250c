"""Tests for PII pseudonymization. All personal data and keys are fake test values."""

import ipaddress
import re
from datetime import date, timedelta

import pytest

from plugcast.llm import queries
from plugcast.llm.feistel import FeistelCipher
from plugcast.llm.pseudonyms import pseudonymize
from plugcast.sources.tables import read_table
from tests.llm.samples import make_corpus, collect_sorted_rows

KEY = b"made up"
PII_SAMPLES = {
    "Jo.Doe7@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "123-45-6789": "ssn",
    "+1 (017) 555-0100": "phone",
    "017-555-0100": "phone",
    "+44 20 7946 0000": "phone",
    "192.0.2.17": "ipv4",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "29/02/2020": "date",
    "2020/02/29": "date",
}


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    rows = collect_sorted_rows(
        pseudonymize(
            make_corpus(spark, [f"😀 see {value}, then." for value in PII_SAMPLES]), KEY
        )
    )
    for (value, kind), row in zip(PII_SAMPLES.items(), rows):
        assert row["spans"] == [
            {"kind": kind, "start": 6, "end": 6 + len(value)}
        ], value
    return {
        value: row["text"].removeprefix("😀 see ").removesuffix(", then.")
        for value, row in zip(PII_SAMPLES, rows)
    }


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ]
    assert size < 10 or ciphertexts != [
        FeistelCipher(b"other").permute(value, size, "test") for value in range(size)
    ]


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(pseudonyms):
    def to_format_mask(value: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))

    assert all(
        pseudonym != original and to_format_mask(pseudonym) == to_format_mask(original)
        for original, pseudonym in pseudonyms.items()
    )
    card_digits = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(card_digits[1::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (017) 555-0100"][-8:] == pseudonyms["017-555-0100"][-8:]
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["02/29/2020"], pseudonyms["29.02.2020"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_month_name_dates_are_consistent_with_numeric_dates(spark, pseudonyms):
    def format_with_month_names(day: date) -> str:
        return f"{day:%B} {day.day}, {day.year}; {day.day} {day:%B %Y} or {day:%b} {day.day} {day.year}, 31 June 2020"

    (row,) = collect_sorted_rows(
        pseudonymize(
            make_corpus(spark, [format_with_month_names(date(2020, 2, 29))]), KEY
        )
    )
    assert row["text"] == format_with_month_names(
        date.fromisoformat(pseudonyms["2020-02-29"])
    )


def test_day_first_and_month_first_pseudonyms_do_not_collide(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(366)]
    text = " ".join(
        sorted(
            {
                f"{day:{date_format}}"
                for day in days
                for date_format in ("%d/%m/%Y", "%m/%d/%Y")
            }
        )
    )
    pseudonymized_df = pseudonymize(make_corpus(spark, [text]), KEY)
    (row,) = collect_sorted_rows(pseudonymized_df)
    assert len(row["spans"]) == len(set(row["text"].split())) == len(text.split())
    assert (
        collect_sorted_rows(pseudonymize(pseudonymized_df, KEY, restore=True))[0][
            "text"
        ]
        == text
    )


def test_iban_match_ends_at_country_specific_length(spark):
    iban = "ES91 2100 0418 4502 0005 1332"
    suffixes = ["", " BIC", " 100 EUR", " 2021"]
    texts = [
        row["text"]
        for row in collect_sorted_rows(
            pseudonymize(
                make_corpus(spark, [iban + suffix for suffix in suffixes]), KEY
            )
        )
    ]
    assert texts[0] != iban and texts == [texts[0] + suffix for suffix in suffixes]


def test_candidates_that_fail_validation_are_unchanged(spark):
    text = "4111111111111112; 2021-02-29; 666-12-3456; 256.1.1.1; 1.2.3.4.5; DE88 3704 0044 0532 0130 00; v2.0; a@b"
    assert collect_sorted_rows(pseudonymize(make_corpus(spark, [text]), KEY)) == [
        {"doc_id": 0, "text": text, "spans": []}
    ]


def test_span_offsets_refer_to_output_text_when_date_length_changes(spark):
    (row,) = collect_sorted_rows(
        pseudonymize(make_corpus(spark, ["1/5/2022 192.0.2.1"]), KEY)
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["spans"]] == row[
        "text"
    ].split()


def test_restore_with_same_key_recovers_original_texts(spark, data_dir, pseudonyms):
    restored_df = pseudonymize(
        make_corpus(spark, pseudonyms.values()), KEY, restore=True
    )
    assert [row["text"] for row in collect_sorted_rows(restored_df)] == list(
        PII_SAMPLES
    )

    original_rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    pseudonymized_df = queries.pseudonymized_texts(spark, data_dir)
    assert (
        any("@mail" in row["text"] for row in original_rows)
        and pseudonymized_df.where("text LIKE '%@mail%'").isEmpty()
    )
    assert (
        collect_sorted_rows(
            pseudonymize(
                pseudonymized_df, queries.DEMO_KEY.encode(), restore=True
            ).select("doc_id", "text")
        )
        == original_rows
    )
