"""Column expressions and join helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def one_based_range(last: Column) -> Column:
    """Return the array 1, 2, ..., `last`, or an empty array if `last` is less than 1."""
    return when(last > 0, sequence(lit(1), last)).otherwise(array().cast("array<int>"))


def window_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash for each sliding window (n-gram) of `width` tokens, in order.

    Each hash combines the hashes of two smaller windows, which is several times cheaper than slicing out each window.
    """
    if width == 1:
        return transform(tokens, lambda token: xxhash64(token))
    shift = width // 2

    def hash_pairs(halves: Column) -> Column:
        window_count = greatest(size(halves) - shift, lit(0))
        left_halves = F.slice(halves, 1, window_count)
        right_halves = F.slice(halves, shift + 1, window_count)
        return zip_with(
            left_halves, right_halves, lambda left, right: xxhash64(left, right)
        )

    return let(
        tokens if width == 2 else window_hashes(tokens, width - shift), hash_pairs
    )


def document_key() -> Column:
    """Return the composite key `document` (ID and text hash), which distinguishes texts with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def add_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct `result` as columns.

    The struct is exploded from a single-element array so that a downstream filter on its fields does not
    recompute it.
    """
    temp_col = _temp_column_name()
    return _flatten_struct(
        docs.select("*", explode_outer(array(result)).alias(temp_col)), temp_col
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left-join `findings` to `docs` and add the fields of the struct returned by `build_result` as columns.

    `build_result` receives the document's row of `findings` as a struct, or null if there is none. `findings` must
    have at most one row per `document_key()`. It is the build side of a shuffle hash join, so texts are not sorted.
    """
    temp_col = _temp_column_name()
    packed_df = findings.select(struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = docs.join(
        packed_df, document_key() == col(temp_col)["document"], "left"
    )
    return _flatten_struct(
        joined_df.withColumn(temp_col, build_result(col(temp_col))), temp_col
    )


def _temp_column_name() -> str:
    return f"result_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
