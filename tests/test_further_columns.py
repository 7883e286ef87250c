"""Tests for logs with extra columns beyond the 15-column raw schema."""

import pandas as pd
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit

from plugcast import cli
from plugcast.columns import RAW_COLUMNS, MissingColumnsError
from plugcast.functions.cells import NULL_MARKERS
from plugcast.plans.ingest import ingest_wide_log
from plugcast.queries import sessions
from tests.comparing import assert_same_rows, run_sql
from tests.samples import make_log_table, make_log, read_published


def with_extra_columns_in_country(
    table: pa.Table, extra_columns: list[str]
) -> pa.Table:
    """Serialize extra columns into `country`, since the standard rules compare it as untrimmed text, as they require."""
    rows = table.select(["country", *extra_columns]).to_pylist()
    serialized = [
        repr([None if value in NULL_MARKERS else value for value in row.values()])
        for row in rows
    ]
    return table.drop_columns(["country", *extra_columns]).append_column(
        "country", pa.array(serialized)
    )


def test_archive_is_deduplicated_on_all_columns(spark, data_dir, tmp_path):
    archive = pyarrow.parquet.read_table(f"{data_dir}/session_archive.parquet")
    extra_columns = [name for name in archive.column_names if name not in RAW_COLUMNS]
    actual = sessions.ingest_session_archive(spark, data_dir, str(tmp_path)).toArrow()
    expected = run_sql(
        "clean_sessions",
        {"charging_sessions": with_extra_columns_in_country(archive, extra_columns)},
    )
    assert actual.column_names[-3:] == extra_columns
    assert_same_rows(with_extra_columns_in_country(actual, extra_columns), expected)

    report = read_published(tmp_path, "cleaning_report")
    profile = read_published(tmp_path, "schema_profile")
    assert (
        report.clean_rows[0] == len(actual)
        and profile.column_name.tolist() == archive.column_names
    )
    assert set(profile.duplicate_rows) == {report.duplicates_removed[0]}


def test_extra_csv_column_names_allow_special_characters(spark, tmp_path):
    values = ["a", "a", "A", " a", None, "NA"]
    pyarrow.csv.write_csv(
        make_log_table([{}] * len(values)).append_column("Ref. `No`", [values]),
        tmp_path / "log.csv",
    )
    cli.main(
        [
            "ingest",
            "--input",
            f"{tmp_path}/log.csv",
            "--output",
            str(tmp_path),
            "--format=csv",
            "--keep-further",
        ]
    )
    assert sorted(
        pd.read_parquet(tmp_path / "clean_sessions")["ref._`no`"], key=str
    ) == [" a", "A", None, "a"]


def test_errors_name_missing_and_reserved_columns(spark, results):
    with pytest.raises(MissingColumnsError, match="station_name"):
        ingest_wide_log(make_log(spark, [{}]).drop("station_name"), results)
    with pytest.raises(ValueError, match="session_start"):
        ingest_wide_log(
            make_log(spark, [{}]).withColumn("session_start", lit("x")), results
        )
