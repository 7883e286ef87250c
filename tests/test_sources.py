"""Tests for CSV exports, portal records and published results. Malformed files and payloads are synthetic."""

import csv
import io
import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plugcast import cli
from plugcast.columns import RAW_COLUMNS, REQUIRED_COLUMNS, delivered_name
from plugcast.operators.cleaning import clean_sessions
from plugcast.queries import forecasts, sessions
from plugcast.runtime import create_small_dataframe
from plugcast.sources import exports
from plugcast.sources.session_log import read_session_log
from tests.comparing import assert_same_rows, run_sql
from tests.samples import VALID_SESSION, make_log_table, make_log, read_published

HEADER = (
    "Date,Station Name,Location Name,Driver ID,Connected Time,Disconnected Time,"
    "Charge Duration (min),Connected Duration (min),Energy Provided (kWh)"
)
RECORD = ",".join(VALID_SESSION.values())
PAYLOAD = json.dumps(
    {delivered_name(column): value for column, value in VALID_SESSION.items()}
)


def create_files_df(spark, *file_texts):
    rows = [
        (file_id, f"{file_id}.csv", text) for file_id, text in enumerate(file_texts)
    ]
    return create_small_dataframe(
        spark, rows, "file_id long, file_name string, file_text string"
    )


def parse_export(text: str | None) -> tuple[list[str], list[list[str]]]:
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return [
        exports.UNIT_HEADERS.get(name, name.strip().lower().replace(" ", "_"))
        for name in header
    ], records


def records_to_log_table(records: list[dict]) -> pa.Table:
    return make_log_table(
        [
            {column: record.get(delivered_name(column)) for column in RAW_COLUMNS}
            for record in records
        ]
    )


def load_portal_sessions(data_dir: str) -> pa.Table:
    def parse_payload(payload):
        try:
            return json.loads(payload or "", parse_int=str, parse_float=str)
        except ValueError:
            return None

    payloads = pq.read_table(f"{data_dir}/portal_records.parquet")[
        "payload"
    ].to_pylist()
    return records_to_log_table(
        [record for record in map(parse_payload, payloads) if isinstance(record, dict)]
    )


def test_export_parsing_matches_csv_module(spark, data_dir, tmp_path):
    header_checks = {
        row.file_id: row
        for row in sessions.export_header_check(spark, data_dir).collect()
    }
    accepted_records = []
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        columns, records = parse_export(file["file_text"])
        missing_columns = [
            name
            for name in map(delivered_name, REQUIRED_COLUMNS)
            if name not in columns
        ]
        assert tuple(header_checks[file["file_id"]])[2:] == (
            columns,
            missing_columns,
            not missing_columns,
            len(records),
        )
        accepted_records += (
            []
            if missing_columns
            else [dict(reversed([*zip(columns, record)])) for record in records]
        )
    expected = run_sql(
        "clean_sessions", {"charging_sessions": records_to_log_table(accepted_records)}
    )
    for _ in range(2):
        assert_same_rows(
            sessions.ingest_csv_exports(spark, data_dir, str(tmp_path)), expected
        )
    assert read_published(tmp_path, "cleaning_report").clean_rows.tolist() == [
        len(expected)
    ]


def test_parses_csv_edge_cases(spark):
    text = f'\ufeff\r\n{HEADER}, DRIVER id ,Country\r\n\r\n1/5/2024,"a,""b""\r\nc", 5" x\n\n{RECORD},d2,US,surplus'
    short_row, full_row = exports.exports_to_session_log(
        create_files_df(spark, text)
    ).collect()
    assert (short_row.station_name, short_row.location_name, short_row.driver_id) == (
        'a,"b"\r\nc',
        ' 5" x',
        None,
    )
    assert (full_row.driver_id, full_row.country, full_row.id_tag) == ("d1", "US", None)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'line, "quoted"\n' * 20_000
    text = f'{HEADER},Invalidity Reason\n{RECORD},"' + note.replace('"', '""') + '"\n'
    assert (
        exports.exports_to_session_log(create_files_df(spark, text))
        .first()
        .invalidity_reason
        == note
    )


def test_rejects_files_missing_required_columns(spark):
    files_df = create_files_df(
        spark,
        None,
        "",
        f"{HEADER.lower()}\n{RECORD}",
        f'{HEADER}\n"unbalanced,',
        f"{HEADER}\n{RECORD}",
    )
    header_checks = exports.check_headers(files_df).collect()
    assert [(len(row.missing_columns), row.record_count) for row in header_checks] == [
        (8, 0),
        (8, 0),
        (3, 1),
        (0, 1),
        (0, 1),
    ]
    assert [row.file_id for row in exports.refused_files(files_df).collect()] == [
        0,
        1,
        2,
    ]
    assert clean_sessions(exports.exports_to_session_log(files_df)).count() == 1


def test_ingests_export_directory_and_reports_empty_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "site 1+2.csv").write_bytes(
        f"{HEADER},Country\n{RECORD},Curaçao".encode("latin-1")
    )
    (input_dir / "nothing 100%.csv").touch()
    cli.main(
        [
            "ingest",
            "--format",
            "csv-exports",
            "--input",
            str(input_dir),
            "--output",
            str(tmp_path),
        ]
    )
    assert read_published(tmp_path, "refused_files").file_name.tolist() == [
        "nothing 100%.csv"
    ]
    assert spark.read.parquet(str(tmp_path / "clean_sessions")).select(
        "country"
    ).collect() == [("Curaçao",)]


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", f'\ufeff{HEADER},Note.1\r\n{RECORD},"two\r\nlines"\r\n'),
        ("csv-lines", f"{HEADER}\n{RECORD}\n"),
        ("csv-exports", f"{HEADER}\n{RECORD}\n"),
        ("json-lines", f"{PAYLOAD}\n\n{PAYLOAD[:20]}\n"),
        ("json-pages", f"[\n{PAYLOAD},\n{PAYLOAD}]"),
    ],
    ids=lambda value: value[:11],
)
def test_all_input_formats_produce_same_session(spark, tmp_path, file_format, text):
    (tmp_path / "delivery").write_text(text, encoding="utf-8", newline="")
    log_df = read_session_log(spark, str(tmp_path), file_format)
    assert_same_rows(clean_sessions(log_df), clean_sessions(make_log(spark, [{}])))


def test_published_csv_round_trip_preserves_values(spark, results):
    names = [
        " a ",
        "",
        None,
        'q"uo,te',
        "two\nlines",
        "cr\r\nlf",
        "007",
        "Zoë",
        "#x",
        "back\\slash\\",
        "NA",
        '""',
    ]
    schema = "name string, moment timestamp_ntz, amount double"
    amounts = [0.1 + 0.2, None, 1e-300, -math.inf]
    rows = [
        (name, datetime(2024, 3, 10, 2, 30, 0, 1), amounts[i % 4])
        for i, name in enumerate(names)
    ]
    results.write_csv(
        "table", create_small_dataframe(spark, [("stale", None, 1.0)], schema)
    )
    results.write_csv(
        "table", create_small_dataframe(spark, [*rows, ("nan", None, math.nan)], schema)
    )
    expected_df = create_small_dataframe(spark, [*rows, ("nan", None, None)], schema)
    assert_same_rows(
        results.read_csv(["absent", "table"], schema), expected_df, tolerance=0
    )


def test_detects_encoding_per_file(results):
    table_dir = Path(results.path_of("with space"))
    table_dir.mkdir(parents=True)
    for encoding in ("utf-8", "latin-1"):
        (table_dir / f"{encoding}.csv").write_bytes("name\r\nZoë\r\n".encode(encoding))
    assert results.read_csv(["with space"], "name string").isEmpty()
    (table_dir / "_SUCCESS").touch()
    assert results.read_csv(["with space"], "name string").collect() == [
        ("Zoë",),
        ("Zoë",),
    ]
    assert results.read_csv(["with space/latin-1"], "name string").collect() == [
        ("Zoë",)
    ]


def test_csv_round_trip_preserves_stored_forecasts(spark, data_dir):
    stored_forecasts = pq.read_table(f"{data_dir}/past_forecasts.parquet")
    forecasts_without_nan = pa.Table.from_pandas(
        stored_forecasts.to_pandas(), stored_forecasts.schema
    )
    assert_same_rows(
        forecasts.result_csv_round_trip(spark, data_dir),
        forecasts_without_nan,
        tolerance=0,
    )
