"""Tests for parsing, cleaning and profiling. The malformed values are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from plugcast.columns import MissingColumnsError
from plugcast.operators import cleaning
from plugcast.queries import sessions
from tests.comparing import assert_same_rows, run_sql
from tests.samples import make_log_table, make_log, to_pandas

CLEANING_CASES = [
    {},
    {},
    {"energy_provided_kwh": " 2.1e1 ", "country": "N/A"},
    {"station_name": " A\t"},
    {
        "session_date": "2024-01-05",
        "connected_time": "23:30:00",
        "disconnected_time": "01:00:00",
    },
    {"session_date": "not a date"},
    {"station_name": ""},
    {"energy_provided_kwh": "abc"},
    {"energy_provided_kwh": "abc"},
    {"energy_provided_kwh": "abd"},
    {"energy_provided_kwh": "-1"},
    {"charge_duration_min": "106"},
    {"charge_duration_min": "0"},
    {"disconnected_time": "08:30:59.999999"},
    {"disconnected_time": "176:30:01"},
]


def parse_values(spark, input_col, values, output_col):
    return [
        row[output_col]
        for row in cleaning.parse_sessions(
            make_log(spark, [{input_col: v} for v in values])
        ).collect()
    ]


def test_numbers_must_be_finite_decimals(spark):
    valid = {"1": 1, "+1.": 1, "-.5": -0.5, "1E3": 1000, "\xa012.50\t": 12.5}
    invalid = dict.fromkeys(
        [
            "1d",
            "12,5",
            "0x10",
            "1e999",
            "Infinity",
            " NaN",
            "1 2",
            "\u0661",
            ".",
            "NA",
            None,
        ]
    )
    cases = valid | invalid
    assert parse_values(
        spark, "energy_provided_kwh", cases, "energy_provided_kwh"
    ) == list(cases.values())


def test_dates_must_be_valid_and_in_a_supported_format(spark):
    valid = ["2/29/2024", "02/29/2024", "2024-02-29", " 2024-02-29T00:00:00.000\n"]
    invalid = [
        "2/29/2023",
        "13/1/2024",
        "2/29/24",
        "2024-2-29",
        "2024-02-29T01:00:00.000",
        "0000-01-01",
        "2024",
    ]
    expected = [datetime(2024, 2, 29, 8, 30)] * len(valid) + [None] * len(invalid)
    assert (
        parse_values(spark, "session_date", valid + invalid, "session_start")
        == expected
    )


def test_times_are_parsed_as_offsets_from_midnight(spark):
    cases = {
        "9:05:07.25": datetime(2024, 1, 5, 9, 5, 7, 250_000),
        "100:00:00": datetime(2024, 1, 9, 4),
        **dict.fromkeys(
            [
                "09:05",
                "9:5:07",
                "9:60:00",
                "9:00:60",
                "-1:00:00",
                "1000:00:00",
                "9:00:00.1234567",
            ]
        ),
    }
    assert parse_values(spark, "connected_time", cases, "session_start") == list(
        cases.values()
    )


def test_names_are_trimmed_but_null_markers_are_matched_untrimmed(spark):
    raw_values = ["\u2003a B\xa0", " NA ", "NA", " nan ", " "]
    assert parse_values(spark, "station_name", raw_values, "station_name") == [
        "a B",
        "NA",
        None,
        None,
        None,
    ]
    assert parse_values(spark, "driver_id", raw_values, "driver_id") == [
        "a B",
        "NA",
        None,
        "nan",
        None,
    ]


def test_equal_start_and_end_times_span_24_hours_across_dst(spark):
    dst_gap_session = {
        "session_date": "3/10/2024",
        "connected_time": "2:30:00",
        "disconnected_time": "2:30:00",
    }
    (row,) = cleaning.clean_sessions(make_log(spark, [dst_gap_session])).collect()
    assert (row.session_start, row.session_end) == (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 11, 2, 30),
    )
    assert (row.parsed_overnight_session, row.actual_connected_duration_min) == (
        1,
        1440,
    )


def test_duration_bounds_of_one_minute_and_one_week_are_inclusive(spark):
    log_df = make_log(
        spark, [{"disconnected_time": "08:31:00"}, {"disconnected_time": "176:30:00"}]
    )
    assert {
        row.actual_connected_duration_min
        for row in cleaning.clean_sessions(log_df).collect()
    } == {1, 10080}


def test_report_counts_each_row_under_its_first_failed_check(spark):
    report = cleaning.cleaning_report(
        cleaning.validate_sessions(make_log(spark, CLEANING_CASES))
    ).first()
    assert tuple(report) == (
        15,
        3,
        4,
        5,
        3,
        1,
        1 / 3,
        datetime(2024, 1, 5, 8, 30),
        datetime(2024, 1, 5, 23, 30),
    )


def test_report_handles_empty_log(spark):
    report = cleaning.cleaning_report(
        cleaning.validate_sessions(make_log(spark, []))
    ).first()
    assert tuple(report) == (0, 0, 0, 0, 0, 0, None, None, None)


def test_rejected_rows_preserve_raw_values_when_duplicates_span_partitions(spark):
    log_df = make_log(
        spark, CLEANING_CASES + [{"energy_provided_kwh": "21.0"}] * 200
    ).repartition(7)
    rejected = cleaning.get_rejected_rows(log_df).collect()
    assert Counter(row.reject_reason for row in rejected) == {
        "duplicate": 203,
        "incomplete": 4,
        "invalid": 5,
    }
    assert sum(row.energy_provided_kwh == "21.0" for row in rejected) == 200


def test_fingerprints_match_if_and_only_if_rows_are_duplicates(spark):
    signed_zeros = [{"energy_provided_kwh": "0"}, {"energy_provided_kwh": "-0.0"}]
    log_df = make_log(
        spark,
        [*CLEANING_CASES, *signed_zeros, {"country": "x"}, {"charge_box_id": "x"}],
    )
    deduplicated_df = cleaning.fingerprint_sessions(log_df).dropDuplicates(
        [cleaning.FINGERPRINT]
    )
    assert_same_rows(
        deduplicated_df.drop(cleaning.FINGERPRINT), cleaning.clean_sessions(log_df)
    )


def test_missing_columns_raise_only_when_required(spark):
    log_df = make_log(spark, [{}])
    assert cleaning.clean_sessions(log_df.drop("country", "driver_id")).count() == 1
    with pytest.raises(MissingColumnsError, match="connected_time, station_name"):
        cleaning.clean_sessions(log_df.drop("station_name", "connected_time"))


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("clean_sessions", cleaning.clean_sessions),
    ],
)
def test_edge_cases_match_reference_sql(spark, name, operator):
    assert_same_rows(
        operator(make_log(spark, CLEANING_CASES)),
        run_sql(name, {"charging_sessions": make_log_table(CLEANING_CASES)}),
    )
