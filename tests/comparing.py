"""Helpers for comparing results regardless of row order and running the reference SQL queries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugcast.queries import restated
from plugcast.runtime import run_concurrently


def run_sql(name: str, tables: str | Path | Mapping[str, pa.Table]) -> pa.Table:
    """Run a reference SQL query in DuckDB against a data directory or the given tables."""
    conn = duckdb.connect()
    if isinstance(tables, Mapping):
        for table_name, table in tables.items():
            conn.register(table_name, table)
    else:
        for path in Path(tables).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(conn.sql(restated.build_query(name)))


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Sequence[Callable]
) -> Callable[[Callable], pa.Table]:
    """Run queries concurrently, since each one leaves most cores idle.

    Return a function that looks up a query's result or re-raises its exception.
    """

    def try_query(query: Callable) -> pa.Table | Exception:
        try:
            return query(spark, data_dir).toArrow()
        except Exception as error:
            return error

    results = dict(
        zip(
            queries,
            run_concurrently(spark, [partial(try_query, query) for query in queries]),
        )
    )

    def get_result(query: Callable) -> pa.Table:
        if isinstance(results[query], Exception):
            raise results[query]
        return results[query]

    return get_result


def cache_per_target(compare_models: Callable) -> Callable:
    """Memoize `compare_models` by model comparison and target, for tests that all use the same data."""
    cache = {}

    def cached_compare_models(comparison, problem):
        key = (repr(comparison), problem.target)
        if key not in cache:
            cache[key] = compare_models(comparison, problem)
        return cache[key]

    return cached_compare_models


def assert_columns_and_unique_key(
    df: DataFrame, expected_schema: str, *key_columns: str
) -> pd.DataFrame:
    """Assert that `df` has the expected schema, is non-empty and has no duplicate keys, and return it as pandas."""
    assert (
        df.schema.simpleString() == StructType.fromDDL(expected_schema).simpleString()
    )
    pdf = df.toArrow().to_pandas()
    assert len(pdf) and not (key_columns and pdf.duplicated(list(key_columns)).any())
    return pdf


def _is_floating_type(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not _is_floating_type(field.type)
    }
    rounded_keys = {
        field.name: table[field.name].cast(pa.float32())
        for field in scalar_fields
        if _is_floating_type(field.type)
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if not _is_floating_type(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        flattened_cols = (
            col.flatten() if pa.types.is_list(col.type) else col
            for col in (actual_col, expected_col)
        )
        actual_col, expected_col = (
            col.to_numpy(zero_copy_only=False) for col in flattened_cols
        )
        np.testing.assert_allclose(
            actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
        )
