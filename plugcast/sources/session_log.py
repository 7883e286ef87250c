"""Read a raw session log in any of the supported input formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plugcast.columns import RAW_COLUMNS, delivered_name
from plugcast.functions.csv_text import has_unclosed_quote
from plugcast.runtime import create_small_dataframe
from plugcast.sources.exports import (
    column_name,
    exports_to_session_log,
    read_export_folder,
)
from plugcast.sources.portal import portal_log, read_json_lines, read_json_pages


def standardize_columns(df: DataFrame, keep_further: bool = False) -> DataFrame:
    """Select the session columns under their standard names, plus any extra columns if `keep_further` is set.

    If several columns map to the same name, the first is kept.
    """
    headers_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "header string"
    )
    standard_names = {
        name: column
        for column in RAW_COLUMNS
        for name in (column, delivered_name(column))
    }
    column_indices: dict[str, int] = {}
    for index, (name,) in enumerate(
        headers_df.select(column_name(col("header"))).collect()
    ):
        if name in standard_names or keep_further:
            column_indices.setdefault(standard_names.get(name, name), index)
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(col(f"_{index}").alias(column) for column, index in column_indices.items())
    )


def read_csv_table(
    spark: SparkSession, path: str, quoted_line_breaks: bool | None = None
) -> DataFrame:
    """Read CSV files that share one header. A file with a different header fails the job.

    A large file is splittable only if no field contains a line break. If `quoted_line_breaks` is None, it is
    inferred with a splittable text scan that stops at the first line with an unclosed quote.
    """
    if quoted_line_breaks is None:
        quoted_line_breaks = (
            not spark.read.text(path).where(has_unclosed_quote(col("value"))).isEmpty()
        )
    return spark.read.csv(
        path, header=True, escape='"', multiLine=quoted_line_breaks, enforceSchema=False
    )


TABLE_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "csv": read_csv_table,
    "csv-lines": lambda spark, path: read_csv_table(
        spark, path, quoted_line_breaks=False
    ),
}
RECORD_READERS = {
    "csv-exports": lambda spark, path: exports_to_session_log(
        read_export_folder(spark, path)
    ),
    "json-lines": lambda spark, path: portal_log(read_json_lines(spark, path)),
    "json-pages": lambda spark, path: portal_log(read_json_pages(spark, path)),
}
FORMATS = (*TABLE_READERS, *RECORD_READERS)


def read_session_log(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    keep_further: bool = False,
) -> DataFrame:
    """Read the raw session log at `path` in one of the `FORMATS`. Only `TABLE_READERS` can keep extra columns."""
    if file_format in TABLE_READERS:
        return standardize_columns(
            TABLE_READERS[file_format](spark, path), keep_further
        )
    if file_format not in RECORD_READERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    if keep_further:
        raise ValueError(
            f"Further columns can be kept only from {', '.join(TABLE_READERS)}"
        )
    return RECORD_READERS[file_format](spark, path)
