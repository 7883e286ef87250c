"""Regression error metrics as aggregate expressions, usable with any grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr

METRICS = ("mae", "rmse", "mape_nonzero_pct", "wmape_pct", "r2")

# Actual values this close to zero are not used as the denominator of a percentage error.
EPSILON = 1e-9


def build_error_metrics(
    actual_col: str = "actual", predicted_col: str = "predicted", metrics=METRICS
) -> list[Column]:
    """Build aggregate expressions for the requested metrics over rows with a non-null actual value.

    R-squared is null for fewer than two rows. For constant actuals it is 1 if every prediction is exact, else 0.
    """
    error = f"({predicted_col} - double({actual_col}))"
    formulas = {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
        "mape_nonzero_pct": f"100 * avg(CASE WHEN abs({actual_col}) > {EPSILON} THEN abs({error} / {actual_col}) END)",
        "wmape_pct": f"""CASE WHEN sum(abs({actual_col})) > {EPSILON}
                              THEN 100 * sum(abs({error})) / sum(abs({actual_col})) END""",
        "r2": f"""CASE WHEN count({actual_col}) < 2 THEN NULL
                       WHEN min({actual_col}) = max({actual_col}) THEN double(max(abs({error})) = 0)
                       ELSE 1 - try_divide(avg({error} * {error}), var_pop({actual_col})) END""",
        "bias": f"avg({error})",
    }
    return [expr(f"{formulas[name]} AS {name}") for name in metrics]


def round_for_ranking(metric: Column | str) -> Column:
    """Round a metric to nine decimals so that floating-point summation order does not affect rankings."""
    return bround(metric, 9)
