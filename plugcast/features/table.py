"""Compute features for every row of a panel.

All per-series windows are partitioned by the series key or a finer key, so they reuse the panel's shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from plugcast.columns import HISTORY_HOURS, HOUR, PANEL_KEY, SERIES, require_columns
from plugcast.features import windows
from plugcast.features.examples import INPUTS, FeatureDataset
from plugcast.features.kinds import (
    Calendar,
    Feature,
    FeatureSet,
    Formula,
    Lag,
    MeanOfNonNull,
    Rolling,
    SeasonalMean,
    ExponentialMean,
    get_base_features,
    is_network_wide,
)
from plugcast.features.series import SeriesFeatureCalculator
from plugcast.functions.arrays import (
    from_matrix,
    pack_vector,
    pack_matrix_rows,
    to_matrix,
)
from plugcast.operators.panel import network_load
from plugcast.operators.partials import freeze_worker_gc
from plugcast.runtime import checkpoint, set_codegen_method_limit

# Network features use a broadcast join up to this many hours (about 20 years, 50 MB) and a shuffle join above it.
MAX_BROADCAST_HOURS = 175_000
# Rows assembled per batch, sized so that the working set fits in the CPU cache.
ASSEMBLY_BATCH_ROWS = 1000


def add_features(
    panel: DataFrame, features: FeatureSet, hourly_df: DataFrame | None = None
) -> DataFrame:
    """Add the named features to a gap-free panel.

    Network-wide features scan the panel a second time, unless its materialized `network_load` is passed as `hourly_df`.
    """
    require_columns(panel, PANEL_KEY)
    set_codegen_method_limit(panel.sparkSession)
    feature_cols = {
        feature: f"_f{i}"
        for i, feature in enumerate(get_base_features(features.values()))
    }

    def filter_by_type(feature_type: type) -> dict:
        return {
            f: name
            for f, name in feature_cols.items()
            if isinstance(f, feature_type) and not is_network_wide(f)
        }

    row_index = (
        {}
        if HISTORY_HOURS in panel.columns
        else {HISTORY_HOURS: f"row_number() {windows.over()} - 1"}
    )
    block_ids, block_sums, ewm_means = windows.build_ewm_steps(
        filter_by_type(ExponentialMean)
    )
    slots, slot_means, overall_means = windows.build_seasonal_mean_steps(
        filter_by_type(SeasonalMean)
    )
    hourly_lags, *merge_steps, rolling_stats = windows.build_rolling_steps(
        filter_by_type(Rolling)
    )
    lags = {
        name: windows.build_window_sql(feature)
        for feature, name in filter_by_type(Lag).items()
    }
    calendar = {name: feature.sql for feature, name in filter_by_type(Calendar).items()}

    # Run steps that require a sort first, while rows are narrow, and steps that add the most columns last.
    steps = [
        row_index,
        block_ids,
        block_sums | slots,
        slot_means,
        ewm_means | overall_means | hourly_lags,
        *merge_steps,
    ]
    df = reduce(_apply_step, [*steps, rolling_stats | lags | calendar], panel)
    if network_cols := {
        feature: name
        for feature, name in feature_cols.items()
        if is_network_wide(feature)
    }:
        hourly_df = checkpoint(network_load(panel)) if hourly_df is None else hourly_df
        df = df.join(_compute_network_features(hourly_df, network_cols), HOUR, "left")

    derived_cols = {
        name: _build_derived_column(f, feature_cols)
        for name, f in features.items()
        if f not in feature_cols
    }
    select_exprs = (
        f"{feature_cols.get(feature, name)} AS {name}"
        for name, feature in features.items()
    )
    return df.withColumns(derived_cols).selectExpr(*panel.columns, *select_exprs)


def build_feature_dataset(
    panel: DataFrame,
    features: FeatureSet,
    hourly_df: DataFrame,
    keep: Sequence[str],
    packed: bool = False,
) -> FeatureDataset:
    """Compute the same features as `add_features` as one plain or `packed` array per row, plus the `keep` columns.

    Calendar and network features are computed once per hour of `hourly_df`, and all windows of a series in one pass.
    If the only per-series features are lags, a single Spark window is used, which is cheaper than sending rows to Python.
    """
    base_features = get_base_features(features.values())
    series_features = [
        f
        for f in base_features
        if not isinstance(f, Calendar) and not is_network_wide(f)
    ]
    if all(isinstance(feature, Lag) for feature in series_features):
        return FeatureDataset.assemble(
            add_features(panel, features, hourly_df), features, keep
        )
    output_features = list(features.values())
    measures = sorted({feature.measure for feature in series_features})
    hourly_features, hourly_features_df = _build_hourly_features(
        hourly_df, base_features
    )

    def assemble_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        series = pa.concat_batches(list(batches)).sort_by(HOUR)
        measure_arrays = {
            name: series[name].to_numpy(zero_copy_only=False).astype(float)
            for name in measures
        }
        calculator = SeriesFeatureCalculator(
            len(series),
            measure_arrays,
            dict(zip(hourly_features, to_matrix(series["facts"]).T)),
        )
        columns = [calculator.of(feature) for feature in output_features]
        for start in range(0, len(series), ASSEMBLY_BATCH_ROWS):
            row_slice = slice(start, start + ASSEMBLY_BATCH_ROWS)
            matrix = np.transpose([column[row_slice] for column in columns])
            inputs = (
                pack_matrix_rows(matrix)
                if packed
                else from_matrix(matrix, nan_as_null=True)
            )
            yield series.select(keep)[row_slice].append_column(INPUTS, inputs)

    joined_df = panel.join(hourly_features_df, HOUR, "left").select(
        *dict.fromkeys([*PANEL_KEY, *keep, *measures]), "facts"
    )
    schema = (
        panel.select(*keep)
        .schema.toNullable()
        .add(INPUTS, BinaryType() if packed else ArrayType(DoubleType()))
    )
    return FeatureDataset(
        joined_df.groupBy(*SERIES).applyInArrow(assemble_features, schema),
        tuple(features),
    )


def _build_hourly_features(
    hourly_df: DataFrame, base_features: Sequence[Feature]
) -> tuple[list, DataFrame]:
    """Return the features and slots that depend only on the hour, and a DataFrame of their values packed in `facts`."""
    network_cols = {
        feature: f"_f{i}"
        for i, feature in enumerate(base_features)
        if is_network_wide(feature)
    }
    exprs = {
        feature: feature.sql
        for feature in base_features
        if isinstance(feature, Calendar)
    } | network_cols
    exprs |= {
        feature.slots: feature.slots.sql
        for feature in base_features
        if isinstance(feature, SeasonalMean)
    }
    values_sql = ", ".join(f"double({sql})" for sql in exprs.values())
    df = (
        _compute_network_features(hourly_df, network_cols)
        if network_cols
        else hourly_df
    )
    df = df.select(
        HOUR,
        pack_vector(expr(f"CAST(array({values_sql}) AS array<double>)")).alias("facts"),
    )
    return list(exprs), (
        broadcast(df) if hourly_df.count() <= MAX_BROADCAST_HOURS else df
    )


def _apply_step(frame: DataFrame, step: windows.ProjectionStep) -> DataFrame:
    return (
        frame.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
        if step
        else frame
    )


def _build_derived_column(
    feature: Feature, feature_cols: Mapping[Feature, str]
) -> Column:
    if not isinstance(feature, Formula | MeanOfNonNull):
        return col(feature_cols[feature])
    operands = [
        _build_derived_column(operand, feature_cols) for operand in feature.operands
    ]
    if isinstance(feature, Formula):
        return feature.compute(*operands)
    total = reduce(add, (zeroifnull(operand) for operand in operands))
    return try_divide(
        total, reduce(add, (operand.isNotNull().cast("int") for operand in operands))
    )


def _compute_network_features(
    hourly_df: DataFrame, feature_cols: Mapping[Lag | Rolling, str]
) -> DataFrame:
    """Compute lags and rolling means of hourly network totals. Each partition holds one year plus its lookback rows."""
    hourly_df = hourly_df.withColumn("year", F.year(HOUR))
    hours_by_year = dict(hourly_df.groupBy("year").count().collect())
    dependent_years = _get_dependent_years(
        hours_by_year, reach=max(feature.hours for feature in feature_cols)
    )
    map_entries = ", ".join(
        f"{year}, array({', '.join(map(str, years))})"
        for year, years in dependent_years.items()
    )
    features_df = (
        _apply_step(
            hourly_df,
            {
                "served": (
                    f"explode(map({map_entries})[year])" if dependent_years else "year"
                )
            },
        )
        .transform(
            _apply_step,
            {
                name: windows.build_window_sql(f, ["served"])
                for f, name in feature_cols.items()
            },
        )
        .where("served = year")
        .select(HOUR, *feature_cols.values())
    )
    return (
        broadcast(features_df)
        if sum(hours_by_year.values()) <= MAX_BROADCAST_HOURS
        else features_df
    )


def _get_dependent_years(
    hours_by_year: Mapping[int, int], reach: int
) -> dict[int, list[int]]:
    """Map each year to itself and the later years whose lookback window of `reach` hours overlaps it."""
    years = sorted(hours_by_year)
    dependent_years = {}
    for i, year in enumerate(years):
        dependent_years[year], hours_between = [year], 0
        for later_year in years[i + 1 :]:
            if hours_between >= reach:
                break
            dependent_years[year].append(later_year)
            hours_between += hours_by_year[later_year]
    return dependent_years
