"""Read named Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.runtime import glob_paths, create_small_dataframe

# Approximate limit on the new data that a stream reads per micro-batch.
MAX_BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(glob_paths(spark, table_path(data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single file or a directory of files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame with the given schema if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else create_small_dataframe(spark, [], schema)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file source requires a directory unless the path is a glob, so wrap the name in braces.
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
