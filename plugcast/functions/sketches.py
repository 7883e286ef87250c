"""Approximate SQL aggregates backed by fixed-size, mergeable sketches."""

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Retaining this many items per KLL level keeps the quantile rank error within about 0.3%.
QUANTILE_PRECISION = 1024


def approx_distinct_sql(expr: str) -> str:
    """Build SQL for the approximate distinct count of an integer expression."""
    return f"hll_sketch_estimate(hll_sketch_agg({expr}, {DISTINCT_PRECISION}))"


def approx_quantile_sql(expr: str, quantile: float) -> str:
    """Build SQL for an approximate quantile of a double expression. The result is null if it has no non-null values."""
    sketch = f"kll_sketch_agg_double({expr}, {QUANTILE_PRECISION})"
    return f"IF(count({expr}) > 0, kll_sketch_get_quantile_double({sketch}, {quantile}D), NULL)"
