"""Parse, deduplicate and validate raw session logs, recording a reject reason for every dropped row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
)

from plugcast.columns import (
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SERIES,
    TEXT_COLUMNS,
    require_columns,
)
from plugcast.functions.cells import (
    digest,
    null_if_missing,
    quoted,
    parse_time_offset,
    parse_date,
    parse_number,
    strip_whitespace,
)
from plugcast.functions.wall_clock import (
    MICROS_PER_MINUTE,
    micros_between,
    start_of_day,
)

MIN_SESSION_MINUTES = 1
MAX_SESSION_MINUTES = 7 * 24 * 60

PARSED_COLUMNS = (
    *SERIES,
    "driver_id",
    "session_start",
    "session_end",
    "parsed_overnight_session",
    *NUMERIC_COLUMNS,
)
CLEAN_COLUMNS = (
    *PARSED_COLUMNS,
    "actual_connected_duration_min",
    "country",
    "charge_box_id",
    "connector_id",
    "id_tag",
    "session_status",
    "invalidity_reason",
)

# Two raw rows are duplicates if they match on these columns after `normalize_raw_columns`.
UNPARSED_COLUMNS = {name: f"unreadable_{name}" for name in NUMERIC_COLUMNS}
DEDUP_COLUMNS = (*RAW_COLUMNS, *UNPARSED_COLUMNS.values())
FINGERPRINT = "fingerprint"

# Column names used internally by cleaning. Extra input columns must not collide with them.
RESERVED_NAMES = (
    *CLEAN_COLUMNS,
    *DEDUP_COLUMNS,
    "midnight",
    "clock_end",
    "copies",
    "reject_reason",
)
DEDUP_ROWS_PER_TASK = 1_000_000

# Target partition size for deduplication, since each task keeps all its distinct rows in memory.
COMPARED_ROWS_PER_TASK = 100_000
# Rows are assigned to those tasks by hash bucket. All rows of a station-day fall in the same bucket.
STATION_DAY = (*SERIES, "session_date")
BUCKETS_PER_TASK = 64


def get_extra_columns(log: DataFrame) -> list[str]:
    """Return the log's columns that are not among the 15 known raw columns."""
    extra_columns = [name for name in log.columns if name not in RAW_COLUMNS]
    if reserved := [name for name in extra_columns if name.lower() in RESERVED_NAMES]:
        raise ValueError(
            f"Rename these further columns, whose names cleaning uses: {', '.join(reserved)}"
        )
    return extra_columns


def select_raw_columns(log: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the 15 raw columns and `extra_columns` as strings. Only optional columns may be missing."""
    require_columns(log, REQUIRED_COLUMNS)
    available = set(log.columns)
    column_exprs = {
        name: quoted(name) if name in available else "NULL"
        for name in (*RAW_COLUMNS, *extra_columns)
    }
    return log.selectExpr(
        *(f"string({expr}) AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def normalize_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and parse numeric columns, keeping the text of unparseable values."""
    parsed_df = raw_df.withColumns(
        {
            **{name: null_if_missing(name) for name in TEXT_COLUMNS},
            **{
                UNPARSED_COLUMNS[name]: null_if_missing(name)
                for name in NUMERIC_COLUMNS
            },
            **{name: strip_whitespace(col(name)) for name in NUMERIC_COLUMNS},
        }
    ).withColumns({name: parse_number(col(name)) for name in NUMERIC_COLUMNS})
    return parsed_df.withColumns(
        {
            text_col: F.expr(f"IF({name} IS NULL, {text_col}, NULL)")
            for name, text_col in UNPARSED_COLUMNS.items()
        }
    )


def deduplicate_rows(
    log: DataFrame, extra_columns: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Deduplicate on the normalized raw columns and `extra_columns`, counting occurrences in `copies`.

    Map-side aggregation keeps a heavily duplicated row from causing skew, but each task must hold all the rows it
    reads. Given the approximate `row_count` of a large log, only skewed buckets are aggregated that way, and the rest
    are first repartitioned into tasks of bounded size. Detecting skewed buckets costs a scan of three columns.
    """
    extra_exprs = [null_if_missing(name).alias(name) for name in extra_columns]
    normalized_df = normalize_raw_columns(
        select_raw_columns(log, extra_columns)
    ).select(*DEDUP_COLUMNS, *extra_exprs)
    dedup_keys = [quoted(name) for name in normalized_df.columns]
    copy_count = count("*").alias("copies")
    if row_count is None or row_count <= COMPARED_ROWS_PER_TASK:
        return normalized_df.groupBy(*dedup_keys).agg(copy_count)
    num_partitions = max(
        log.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / COMPARED_ROWS_PER_TASK),
    )
    bucket = pmod(F.hash(*STATION_DAY), lit(num_partitions * BUCKETS_PER_TASK))
    skewed_buckets = [
        row[0]
        for row in normalized_df.groupBy(bucket)
        .count()
        .where(col("count") > COMPARED_ROWS_PER_TASK)
        .collect()
    ]
    unskewed_df = (
        normalized_df.where(~bucket.isin(skewed_buckets))
        .repartition(num_partitions, *STATION_DAY)
        .groupBy(*dedup_keys)
        .agg(copy_count)
    )
    return (
        unskewed_df.union(
            normalized_df.where(bucket.isin(skewed_buckets))
            .groupBy(*dedup_keys)
            .agg(copy_count)
        )
        if skewed_buckets
        else unskewed_df
    )


def _parse_columns(normalized_df: DataFrame) -> DataFrame:
    """Trim the identifiers and derive session start and end timestamps from the date and time columns."""
    columns_to_trim = (
        *SERIES,
        "driver_id",
        "session_date",
        "connected_time",
        "disconnected_time",
    )
    return (
        normalized_df.withColumns(
            {name: strip_whitespace(col(name)) for name in columns_to_trim}
        )
        .withColumn("midnight", start_of_day(parse_date(col("session_date"))))
        .withColumns(
            {
                **{
                    name: F.expr(f"IF({name} IN ('', 'nan'), NULL, {name})")
                    for name in SERIES
                },
                "driver_id": F.expr("nullif(driver_id, '')"),
                "session_start": col("midnight")
                + parse_time_offset(col("connected_time")),
                "clock_end": col("midnight")
                + parse_time_offset(col("disconnected_time")),
            }
        )
        .withColumns(
            {
                "parsed_overnight_session": F.expr(
                    "IF(clock_end <= session_start, 1, 0)"
                ),
                "session_end": F.expr(
                    "IF(clock_end <= session_start, clock_end + INTERVAL 1 DAY, clock_end)"
                ),
            }
        )
    )


def _reject_reason() -> Column:
    non_null_columns = ("session_start", "session_end", *SERIES, *NUMERIC_COLUMNS)
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in non_null_columns)
    is_valid = f"""energy_provided_kwh >= 0
        AND charge_duration_min > 0
        AND charge_duration_min <= connected_duration_min
        AND actual_connected_duration_min BETWEEN {MIN_SESSION_MINUTES} AND {MAX_SESSION_MINUTES}"""
    return F.expr(
        f"CASE WHEN {is_incomplete} THEN 'incomplete' WHEN NOT ({is_valid}) THEN 'invalid' END"
    )


def _parse_and_validate(normalized_df: DataFrame) -> DataFrame:
    """Parse the normalized columns and add `reject_reason`, which is null for valid sessions."""
    duration_min = (
        micros_between(col("session_start"), col("session_end")) / MICROS_PER_MINUTE
    )
    sessions = _parse_columns(normalized_df).withColumn(
        "actual_connected_duration_min", duration_min
    )
    # The explode blocks predicate pushdown, which would otherwise repeat the parsing in every filter condition.
    return sessions.withColumn("reject_reason", explode(array(_reject_reason())))


def parse_sessions(log: DataFrame) -> DataFrame:
    """Parse each raw row into a typed session. An end time at or before the start rolls over to the next day."""
    return _parse_columns(normalize_raw_columns(select_raw_columns(log))).select(
        *PARSED_COLUMNS
    )


def validate_sessions(
    log: DataFrame, extra_columns: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Deduplicate, parse and validate a log, adding `copies` and `reject_reason`."""
    validated_df = _parse_and_validate(deduplicate_rows(log, extra_columns, row_count))
    return validated_df.select(
        *CLEAN_COLUMNS, *map(quoted, extra_columns), "copies", "reject_reason"
    )


def filter_valid_sessions(validated_df: DataFrame) -> DataFrame:
    """Keep the validated sessions that are complete and physically possible."""
    return validated_df.where("reject_reason IS NULL").drop("copies", "reject_reason")


def clean_sessions(log: DataFrame, row_count: int | None = None) -> DataFrame:
    """Drop duplicate, incomplete and invalid sessions. An approximate `row_count` sizes the partitions."""
    return filter_valid_sessions(validate_sessions(log, row_count=row_count))


def _with_fingerprint(raw_df: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, which would otherwise serialize differently.
    normalized_df = normalize_raw_columns(raw_df).withColumns(
        {name: col(name) + 0.0 for name in NUMERIC_COLUMNS}
    )
    return normalized_df.withColumn(FINGERPRINT, digest(*DEDUP_COLUMNS))


def fingerprint_sessions(log: DataFrame) -> DataFrame:
    """Return valid sessions, including duplicates, with a fingerprint that matches only between duplicates.

    Incremental jobs store this 32-byte hash instead of the raw columns. `log` may be a streaming DataFrame.
    """
    validated_df = _parse_and_validate(_with_fingerprint(select_raw_columns(log)))
    return validated_df.where("reject_reason IS NULL").select(
        *CLEAN_COLUMNS, FINGERPRINT
    )


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, with its original values and its `reject_reason`.

    Identical rows are counted before the shuffle, so a heavily duplicated row causes no skew. Only distinct raw
    variants are ranked, and only rejected rows are expanded again, in chunks distributed across tasks.
    """
    variants_df = (
        select_raw_columns(log)
        .groupBy(*RAW_COLUMNS)
        .count()
        .withColumn("raw", struct(*RAW_COLUMNS))
    )
    is_first = row_number().over(Window.partitionBy(FINGERPRINT).orderBy("raw")) == 1
    ranked_df = _with_fingerprint(variants_df).select(
        "raw", "count", is_first.cast("int").alias("firsts")
    )
    reason_counts = "stack(2, reject_reason, bigint(firsts), 'duplicate', count - firsts) AS (reject_reason, rows)"
    return (
        _parse_and_validate(normalize_raw_columns(ranked_df.select("*", "raw.*")))
        .selectExpr("raw", reason_counts)
        .where("reject_reason IS NOT NULL AND rows > 0")
        .withColumn(
            "done", F.expr(f"explode(sequence(0, rows - 1, {DEDUP_ROWS_PER_TASK}))")
        )
        .repartition(F.hash("raw", "done"))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(1, least(rows - done, {DEDUP_ROWS_PER_TASK})))"),
        )
        .select("reject_reason", "raw.*")
    )


def cleaning_report(validated_df: DataFrame) -> DataFrame:
    """Return a one-row report that counts raw rows by their first failed check and summarizes the valid sessions."""
    valid_filter = "FILTER (WHERE reject_reason IS NULL)"
    return validated_df.selectExpr(
        "coalesce(sum(copies), 0) AS input_rows",
        "coalesce(sum(copies - 1), 0) AS duplicates_removed",
        "count_if(reject_reason = 'incomplete') AS missing_removed",
        "count_if(reject_reason = 'invalid') AS invalid_physical_sessions_removed",
        f"count(*) {valid_filter} AS clean_rows",
        f"coalesce(sum(parsed_overnight_session) {valid_filter}, 0) AS overnight_sessions",
        f"avg(parsed_overnight_session) {valid_filter} AS overnight_session_fraction",
        f"min(session_start) {valid_filter} AS session_start_min",
        f"max(session_start) {valid_filter} AS session_start_max",
    )
