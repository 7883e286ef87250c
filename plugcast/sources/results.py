"""Write a job's tables and reports to an output directory, and read them back for serving."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, lit, nanvl, some, when
from pyspark.sql.types import StructType

from plugcast.functions.csv_text import has_unclosed_quote
from plugcast.runtime import (
    collect_at_most,
    run_concurrently,
    new_scratch_path,
    glob_paths,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MAX_LATIN1_FILES = 10_000


class ResultFolder:
    """Output directory with one subdirectory of part files per result. A write overwrites only that subdirectory.

    If no path is given, results go to a new directory under `spark.checkpoint.dir`, which is logged as a warning.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "results")
        if not path:
            log.warning("No output folder was given; results go to %s", self.path)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header. Null and NaN are written as empty fields."""
        nan_to_null = {
            column: nanvl(column, lit(None))
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        writer = df.withColumns(nan_to_null).write.options(
            **CSV_DIALECT, timestampNTZFormat=TIME_FORMAT
        )
        writer.csv(self.path_of(name), mode="overwrite")

    def write_csvs(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Write independent tables concurrently. Pass a callable if building a table triggers Spark jobs."""

        def write_table(name: str, table: DataFrame | Callable[[], DataFrame]) -> None:
            self.write_csv(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(
            self.spark,
            [partial(write_table, name, table) for name, table in tables.items()],
        )

    def write_json(self, name: str, report_df: DataFrame) -> None:
        """Write a report with one JSON object per row."""
        report_df.write.json(
            self.path_of(name), mode="overwrite", ignoreNullFields=False
        )

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write a large DataFrame as Parquet and read it back to avoid recomputing it."""
        df.write.parquet(self.path_of(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def has(self, name: str) -> bool:
        """Return whether a result has been fully written, based on its `_SUCCESS` marker."""
        return bool(glob_paths(self.spark, f"{self.path_of(name)}/_SUCCESS"))

    def require(self, name: str) -> None:
        if not self.has(name):
            raise FileNotFoundError(
                f"The result {name} has not been published in {self.path}"
            )

    def read_parquet(self, name: str) -> DataFrame:
        self.require(name)
        return self.spark.read.parquet(self.path_of(name))

    def read_csv(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the first result in `names` that exists, or return an empty DataFrame.

        A result is a fully written directory or a single file `<name>.csv`. Files that are not valid
        UTF-8 are read as Latin-1.
        """
        for name in names:
            if self.has(name):
                return self._read_csv(self.path_of(name), schema)
            if glob_paths(self.spark, f"{self.path_of(name)}.csv"):
                return self._read_csv(f"{self.path_of(name)}.csv", schema)
        return create_small_dataframe(self.spark, [], schema)

    def _read_csv(self, path: str, schema: StructType | str) -> DataFrame:
        """Read CSV files after an initial scan that detects their encodings and whether they are splittable."""
        line = col("value")
        latin1_path = when(~is_valid_utf8(line), col("_metadata.file_path"))
        scan_df = (
            self.spark.read.text(path)
            .groupBy(latin1_path)
            .agg(some(has_unclosed_quote(line)))
        )
        multiline_by_path = dict(
            collect_at_most(scan_df, MAX_LATIN1_FILES, "files that are not UTF-8")
        )

        def read_with_encoding(encoding: str) -> DataFrame:
            # An unquoted empty field is always null. Overriding nullValue keeps a quoted one as an empty string.
            reader = self.spark.read.options(
                **CSV_DIALECT, nullValue="\0", mode="FAILFAST", enforceSchema=False
            )
            return reader.csv(
                path,
                schema,
                encoding=encoding,
                multiLine=any(multiline_by_path.values()),
            )

        if not (latin1_files := list(filter(None, multiline_by_path))):
            return read_with_encoding("UTF-8")
        is_latin1 = col("_metadata.file_path").isin(latin1_files)
        return (
            read_with_encoding("UTF-8")
            .where(~is_latin1)
            .unionByName(read_with_encoding("ISO-8859-1").where(is_latin1))
        )
