"""Pipeline stages shared between jobs, each computed once and checkpointed to shared storage."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plugcast.columns import DEMAND, ENERGY, HISTORY_HOURS, MEASURES, PANEL_KEY, SERIES
from plugcast.features.audit import PRODUCTION_RULE, STUDY_RULE, AuditRule, FeatureAudit
from plugcast.features.catalog import CORE_FEATURES, STUDY_CANDIDATES, pick
from plugcast.features.examples import FeatureDataset
from plugcast.features.kinds import FeatureSet
from plugcast.features.table import build_feature_dataset, add_features
from plugcast.functions.wall_clock import MICROS_PER_MINUTE, micros_between
from plugcast.operators.cleaning import (
    cleaning_report,
    validate_sessions,
    filter_valid_sessions,
)
from plugcast.operators.panel import (
    busy_hours,
    fill_idle_hours,
    network_load_from_busy_hours,
    series_spans,
)
from plugcast.operators.splits import TEST_SHARE, TemporalSplit, plan_split_from_hours
from plugcast.runtime import checkpoint

SORTED_CORE_FEATURES = pick(CORE_FEATURES, sorted(CORE_FEATURES))
EXAMPLE_COLUMNS = (*PANEL_KEY, HISTORY_HOURS, DEMAND, ENERGY)

# About 128 MB of doubles.
VALUES_PER_TASK = 16_000_000
# Limit the row count even for narrow rows: each sort buffers all of a task's rows, including their series keys.
ROWS_PER_TASK = 250_000


def count_panel_rows(rows: DataFrame, first_hour: Column, last_hour: Column) -> int:
    """Count the hours from each series' earliest `first_hour` through its latest `last_hour`, summed over all series."""
    hours = (
        micros_between(F.min(first_hour), F.max(last_hour)) / (60 * MICROS_PER_MINUTE)
        + 1
    )
    return int(
        rows.groupBy(*SERIES).agg(hours.alias("hours")).agg(F.sum("hours")).first()[0]
        or 0
    )


def panel_with_room(
    busy_hours_df: DataFrame, panel_rows: int, num_features: int
) -> DataFrame:
    """Build the panel with enough partitions for `panel_rows` rows and `num_features` features.

    Spark would otherwise size the shuffle from the much smaller input.
    """
    min_partitions = max(
        panel_rows * (len(MEASURES) + num_features) / VALUES_PER_TASK,
        panel_rows / ROWS_PER_TASK,
    )
    num_partitions = max(
        busy_hours_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(min_partitions),
    )
    return fill_idle_hours(busy_hours_df.repartition(num_partitions, *SERIES))


class CleanedLog:
    """Clean sessions and their cleaning report, from one pass over a raw log. `row_count` is used to size partitions."""

    def __init__(
        self,
        log: DataFrame,
        extra_columns: Sequence[str] = (),
        row_count: int | None = None,
    ):
        self.raw = log
        self.judged = checkpoint(validate_sessions(log, extra_columns, row_count))
        self.sessions = filter_valid_sessions(self.judged)

    @cached_property
    def report(self) -> DataFrame:
        return checkpoint(cleaning_report(self.judged))

    @cached_property
    def session_count(self) -> int:
        return self.report.first()["clean_rows"]


@dataclass(frozen=True)
class ModelData:
    """Train and test feature datasets, with the feature audit of the training set."""

    all_rows: FeatureDataset
    train: FeatureDataset
    test: FeatureDataset
    audit: FeatureAudit


class Network:
    """The hourly history of a charging network, checkpointed for jobs that read it more than once.

    Only busy hours are stored. Idle hours are filled in after the shuffle that downstream steps need anyway.
    Rows are sorted by series within each partition, so the repeated series keys compress well in those shuffles.
    An approximate `session_count` lets `busy_hours` use a cheaper strategy.
    """

    def __init__(
        self,
        sessions: DataFrame,
        test_share: float = TEST_SHARE,
        session_count: int | None = None,
    ):
        self.spark = sessions.sparkSession
        self.test_share = test_share
        self.busy_hours = checkpoint(
            busy_hours(sessions, session_count).sortWithinPartitions(*PANEL_KEY)
        )
        self.spans = checkpoint(series_spans(self.busy_hours))
        self.panel_rows = count_panel_rows(self.spans, col("first"), col("last"))
        self.panel = self.panel_with_room(0)

    def panel_with_room(self, num_features: int) -> DataFrame:
        """Return the panel with enough partitions for `num_features` features."""
        return panel_with_room(self.busy_hours, self.panel_rows, num_features)

    @cached_property
    def hourly(self) -> DataFrame:
        """Network-wide totals and the maximum history length across series, per hour."""
        return checkpoint(network_load_from_busy_hours(self.busy_hours, self.spans))

    @cached_property
    def split(self) -> TemporalSplit:
        return plan_split_from_hours(self.hourly, self.test_share)

    def feature_table(self, features: FeatureSet) -> DataFrame:
        return add_features(self.panel_with_room(len(features)), features, self.hourly)

    def examples(self, features: FeatureSet, packed: bool = False) -> FeatureDataset:
        """Return all panel rows with their targets and the given features, without checkpointing."""
        return build_feature_dataset(
            self.panel_with_room(len(features)),
            features,
            self.hourly,
            EXAMPLE_COLUMNS,
            packed,
        )

    def train_examples(self, features: FeatureSet) -> FeatureDataset:
        """Return the training set, for jobs that read its features only once. No feature depends on the test period."""
        pre_cutoff_df = self.panel_with_room(len(features)).where(
            self.split.is_before_cutoff
        )
        return build_feature_dataset(
            pre_cutoff_df, features, self.hourly, EXAMPLE_COLUMNS, packed=True
        ).where(self.split.is_train)

    def model_data(
        self, features: FeatureSet, rule: AuditRule, compact: bool = False
    ) -> ModelData:
        """Compute and materialize the train and test features. `compact` trades run time for lower disk usage."""
        dataset = self.examples(features, packed=not compact).where(
            self.split.is_model_row
        )
        materialized = dataset.compacted() if compact else dataset.checkpointed()
        train = materialized.where(self.split.is_train)
        return ModelData(
            materialized,
            train,
            materialized.where(self.split.is_test),
            FeatureAudit(train, rule),
        )

    @cached_property
    def core_data(self) -> ModelData:
        """Model data for the production run, with the core features sorted by name."""
        return self.model_data(SORTED_CORE_FEATURES, PRODUCTION_RULE)

    @cached_property
    def study_data(self) -> ModelData:
        """Model data for the demand and energy studies."""
        return self.model_data(STUDY_CANDIDATES, STUDY_RULE, compact=True)
