"""Feature quality checks: coverage, constant values, target correlation and lag alignment."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lag, posexplode, struct

from plugcast.columns import DEMAND, HOUR, PANEL_KEY, SERIES, require_columns
from plugcast.features.examples import FeatureDataset
from plugcast.features.naming import get_feature_family
from plugcast.functions.cells import is_finite
from plugcast.functions.metrics import round_for_ranking
from plugcast.functions.sketches import DISTINCT_PRECISION
from plugcast.operators.partials import FAN_IN
from plugcast.operators.quantiles import exact_quantiles, histograms
from plugcast.operators.ranking import top_n_rows
from plugcast.runtime import checkpoint, create_small_dataframe

KEEP = "keep"

# Values within this tolerance are treated as equal, since floating-point sums depend on summation order.
ROUNDING_TOLERANCE = 1e-12

# Spark falls back from hash-based to sort-based aggregation once a task holds 128 groups of sketches.
SKETCH_GROUPS = 96
# Number of evenly spaced quantile points that summarize a batch of rows. The rank error is below 0.8% of the rows.
SUMMARY_POINTS = 128


@dataclass(frozen=True)
class AuditRule:
    """The minimum non-null fraction for a feature, and the status prefix for features that fail the audit."""

    min_coverage: float
    verdict_prefix: str = ""


PRODUCTION_RULE = AuditRule(0.35)
STUDY_RULE = AuditRule(0.15, "drop_")


@dataclass(frozen=True)
class FeatureAudit:
    """Selects the features that have sufficient coverage and are not constant in the training set."""

    train: FeatureDataset
    rule: AuditRule

    def coverage(self, feature: str) -> float:
        histogram = self.train.histograms.get(feature)
        return histogram.total / self.train.count if histogram else 0.0

    def status(self, feature: str) -> str:
        histogram = self.train.histograms.get(feature)
        checks = {
            "empty": histogram is None,
            "low_coverage": self.coverage(feature) < self.rule.min_coverage,
            "constant": histogram
            and math.isclose(
                histogram.lows[0],
                histogram.highs[-1],
                rel_tol=ROUNDING_TOLERANCE,
                abs_tol=ROUNDING_TOLERANCE,
            ),
        }
        return next(
            (
                self.rule.verdict_prefix + reason
                for reason, failed in checks.items()
                if failed
            ),
            KEEP,
        )

    @cached_property
    def kept(self) -> list[str]:
        return [
            feature for feature in self.train.features if self.status(feature) == KEEP
        ]

    def families(self) -> DataFrame:
        """Return each feature's coverage, status and family."""
        rows = [
            (name, self.coverage(name), self.status(name), get_feature_family(name))
            for name in self.train.features
        ]
        schema = (
            "feature string, non_null_fraction double, status string, family string"
        )
        return create_small_dataframe(self.train.rows.sparkSession, rows, schema)

    def table(self) -> DataFrame:
        """Return each feature's coverage, exact distinct count and status, sorted by status and descending coverage.

        Values are compared at nine decimal places to ignore floating-point differences caused by summation order.
        """
        distinct_counts = self.train.vectors().distinct_counts(
            self.train.count, _round_to_nine_decimals
        )
        rows = [
            (
                name,
                self.coverage(name),
                distinct_counts.get(index, 0),
                self.status(name),
            )
            for index, name in enumerate(self.train.features)
        ]
        rows.sort(key=lambda row: (row[3], -row[1], row[0]))
        schema = (
            "feature string, non_null_fraction double, n_unique long, status string"
        )
        return create_small_dataframe(self.train.rows.sparkSession, rows, schema)


def _round_to_nine_decimals(values: np.ndarray) -> np.ndarray:
    return np.where(np.abs(values) < 1e6, np.rint(values * 1e9) / 1e9, values)


def _build_feature_name_table(dataset: FeatureDataset) -> DataFrame:
    return create_small_dataframe(
        dataset.rows.sparkSession,
        enumerate(dataset.features),
        "group int, feature string",
    )


def _summarize_values(values: np.ndarray) -> list[tuple]:
    """Return a batch's quantile points, their weights, and its distinct values after scaling by 1e6 and rounding."""
    values, num_points = np.sort(values), min(len(values), SUMMARY_POINTS)
    bounds = np.arange(num_points + 1) * len(values) // num_points
    rounded = np.rint(values * 1e6) + 0.0
    return [
        (
            values[(bounds[:-1] + bounds[1:]) // 2],
            np.diff(bounds),
            rounded[np.r_[True, rounded[1:] > rounded[:-1]]],
        )
    ]


def compute_approximate_statistics(dataset: FeatureDataset) -> DataFrame:
    """Compute each feature's value count, approximate median and approximate distinct count in a single pass.

    Tasks pre-aggregate their rows: the HLL sketches see each value (rounded to six decimal places) once per batch,
    and the median is computed from the weighted quantile points.
    """
    batches_df = dataset.vectors().per_group(
        _summarize_values,
        "value array<double>, copies array<long>, rounded array<double>",
    )
    hashed_df = batches_df.select("*", posexplode("rounded")).selectExpr(
        "group",
        "xxhash64(col) AS digest",
        "IF(pos = 0, struct(group, value, copies), NULL) AS landmarks",
    )
    sketch_exprs = (
        f"hll_sketch_agg(IF(group DIV {SKETCH_GROUPS} = {sketch_index}, digest, NULL), {DISTINCT_PRECISION})"
        for sketch_index in range(len(dataset.features) // SKETCH_GROUPS + 1)
    )
    bucketed_df = hashed_df.selectExpr(
        "*",
        f"group % {SKETCH_GROUPS} AS place",
        f"spark_partition_id() DIV {FAN_IN} AS branch",
    )
    summaries_df = checkpoint(
        bucketed_df.groupBy("place", "branch").agg(
            expr(f"array({', '.join(sketch_exprs)}) AS sketches"),
            collect_list("landmarks").alias("landmarks"),
        )
    )
    by_feature = summaries_df.select("place", posexplode("sketches")).groupBy(
        expr(f"place + pos * {SKETCH_GROUPS}")
    )
    distinct_counts = dict(
        by_feature.agg(expr("hll_sketch_estimate(hll_union_agg(col))")).collect()
    )
    quantile_points_df = summaries_df.selectExpr("inline(landmarks)").selectExpr(
        "group", "inline(arrays_zip(value, copies))"
    )
    coarse_histograms = histograms(quantile_points_df)
    medians = exact_quantiles(quantile_points_df, [0.5], coarse_histograms)
    rows = [
        (
            (name, coarse_histograms[i].total, medians[i][0], distinct_counts[i])
            if i in coarse_histograms
            else (name, 0, None, 0)
        )
        for i, name in enumerate(dataset.features)
    ]
    schema = (
        "feature string, value_count long, approx_median double, approx_distinct long"
    )
    return create_small_dataframe(dataset.rows.sparkSession, rows, schema)


def compute_target_correlation(
    dataset: FeatureDataset, target: str = DEMAND, min_pairs: int = 11
) -> DataFrame:
    """Rank features by absolute Pearson correlation with the target, using the rows where each feature is finite."""
    pairs_df = dataset.rows.select(
        posexplode(dataset.inputs).alias("group", "x"), col(target).alias("y")
    )
    correlations_df = (
        pairs_df.where(is_finite("x"))
        .groupBy("group")
        .agg(
            expr("count(*) AS pair_count"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS correlation"
            ),
            expr(
                f"max(x) - min(x) > {ROUNDING_TOLERANCE} * max(abs(x)) AND min(y) < max(y) AS both_vary"
            ),
        )
        .where(f"pair_count >= {min_pairs} AND both_vary")
        .join(_build_feature_name_table(dataset), "group")
        .selectExpr(
            "feature",
            "pair_count",
            "correlation",
            "abs(correlation) AS abs_correlation",
        )
    )
    sort_order = [round_for_ranking("abs_correlation").desc(), "feature"]
    return top_n_rows(
        correlations_df, sort_order, len(dataset.features), "feature_rank"
    )


def check_lag_alignment(feature_table: DataFrame, hours: int = 168) -> DataFrame:
    """Check that a demand lag equals the demand exactly `hours` hours earlier. Mismatches are reported, not raised."""
    lag_column = f"lag_{hours}h_sessions"
    require_columns(feature_table, (*PANEL_KEY, DEMAND, lag_column))
    source_row = lag(struct(HOUR, DEMAND), hours).over(
        Window.partitionBy(*SERIES).orderBy(HOUR)
    )
    comparison_df = (
        feature_table.select(*PANEL_KEY, lag_column, source_row.alias("source"))
        .where(f"NOT isnan({lag_column}) AND {lag_column} IS NOT NULL")
        .selectExpr(
            f"abs({lag_column} - source.{DEMAND}) AS difference",
            f"source.{HOUR} + INTERVAL {hours} HOURS <=> {HOUR} AND source.{DEMAND} <=> {lag_column} AS aligned",
        )
    )
    return comparison_df.selectExpr(
        f"{hours} AS lag_hours",
        "count(*) AS checked_rows",
        "avg(int(aligned)) AS aligned_fraction",
        "double(max(difference)) AS max_abs_value_difference",
        "IF(count(*) = 0, 'no_non_null_lag_rows', IF(every(aligned), 'ok', 'check_failed')) AS status",
    )
