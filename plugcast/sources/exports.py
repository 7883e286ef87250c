"""Parse CSV exports from site operators, whose headers differ in order, spelling and completeness.

Each file is a row of `file_id`, `file_name` and `file_text`, and is parsed using its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    size,
    transform,
    translate,
)

from plugcast.columns import RAW_COLUMNS, REQUIRED_COLUMNS, delivered_name
from plugcast.functions import csv_text
from plugcast.functions.cells import strip_whitespace
from plugcast.runtime import create_small_dataframe

# Maps headers with a unit in parentheses to their column names.
UNIT_HEADERS = {
    "Charge Duration (min)": "charge_duration_min",
    "Connected Duration (min)": "connected_duration_min",
    "Energy Provided (kWh)": "energy_provided_kwh",
}


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row, falling back to Latin-1 for files that are not valid UTF-8."""
    files_df = spark.read.load(path, format="binaryFile")
    path_expr = "regexp_replace({}, '^[^/]*/+', '') AS place".format
    non_empty_df = files_df.selectExpr(path_expr("_metadata.file_path"), "content")
    # Spark lists empty files but returns no rows for them. They must still be reported as rejected.
    paths_df = create_small_dataframe(
        spark, zip(files_df.inputFiles()), "uri string"
    ).selectExpr(path_expr("uri"))
    return non_empty_df.unionByName(
        paths_df.join(non_empty_df, "place", "left_anti"), allowMissingColumns=True
    ).selectExpr(
        "xxhash64(place) AS file_id",
        "url_decode(replace(substring_index(place, '/', -1), '+', '%2B')) AS file_name",
        "coalesce(try_validate_utf8(string(content)), decode(content, 'ISO-8859-1')) AS file_text",
    )


def column_name(header: Column) -> Column:
    """Normalize a header to a column name: trim it, lowercase it and replace spaces with underscores."""
    mapped_name = map_from_arrays(
        lit(list(UNIT_HEADERS)), lit(list(UNIT_HEADERS.values()))
    )[header]
    return coalesce(mapped_name, translate(lower(strip_whitespace(header)), " ", "_"))


def _with_header(files_df: DataFrame) -> DataFrame:
    headers = csv_text.split_fields(csv_text.extract_first_record(col("file_text")))
    required_columns = lit([delivered_name(column) for column in REQUIRED_COLUMNS])
    return (
        files_df.withColumn(
            "column_names", coalesce(transform(headers, column_name), array())
        )
        .withColumn("missing_columns", array_except(required_columns, "column_names"))
        .withColumn("accepted", size("missing_columns") == 0)
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's column names, missing required columns and record count."""
    record_count = greatest(size(csv_text.split_records(col("file_text"))) - 1, lit(0))
    return (
        _with_header(files_df)
        .withColumn("record_count", record_count.cast("long"))
        .select(
            "file_id",
            "file_name",
            "column_names",
            "missing_columns",
            "accepted",
            "record_count",
        )
    )


def refused_files(files_df: DataFrame) -> DataFrame:
    """Return the files that are missing required columns, with the names of those columns."""
    return (
        _with_header(files_df)
        .where("NOT accepted")
        .select("file_id", "file_name", "missing_columns")
    )


def exports_to_session_log(files_df: DataFrame) -> DataFrame:
    """Parse the records of all accepted files into a session log, matching columns by name."""
    indices_sql = ", ".join(
        f"int(array_position(column_names, '{delivered_name(column)}')) - 1"
        for column in RAW_COLUMNS
    )
    return (
        _with_header(files_df)
        .where("accepted")
        .selectExpr("file_text", f"array({indices_sql}) AS places")
        .select(
            "places",
            posexplode(csv_text.split_records(col("file_text"))).alias(
                "line", "record"
            ),
        )
        .where("line > 0")
        .withColumn("cells", csv_text.split_fields(col("record")))
        .selectExpr(
            *(
                f"get(cells, places[{index}]) AS {column}"
                for index, column in enumerate(RAW_COLUMNS)
            )
        )
    )
