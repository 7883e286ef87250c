"""Declarative feature types.

Each feature is declared once. `features.table` computes it for every panel row, and `forecasting.state`
computes it for the hour following the known history, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from plugcast.columns import HOUR, NETWORK_DEMAND, NETWORK_ENERGY

# Exponentially weighted and expanding means require at least two hours of history.
MIN_EWM_HOURS = 2


@dataclass(frozen=True)
class Calendar:
    """A SQL expression that depends only on the hour timestamp."""

    sql: str


@dataclass(frozen=True)
class Lag:
    """The value of a measure `hours` hours earlier."""

    measure: str
    hours: int


@dataclass(frozen=True)
class Rolling:
    """The rolling `mean`, `std`, `min`, `max` or `sum` of a measure over the preceding hours.

    Requires `min_hours` of history in a feature table, and `min_hours_ahead` when forecasting.
    """

    measure: str
    hours: int
    statistic: str
    min_hours: int
    min_hours_ahead: int


@dataclass(frozen=True)
class ExponentialMean:
    """The exponentially weighted mean (EWM) of a measure, up to and including the previous hour."""

    measure: str
    span: int

    def __post_init__(self):
        if self.span < 2:
            raise ValueError("A smoothing span must be at least 2 hours")

    @property
    def gain(self) -> float:
        """The smoothing factor (alpha), which is the weight of the most recent value."""
        return 2 / (self.span + 1)


@dataclass(frozen=True)
class SeasonalSlots:
    """A SQL expression that maps each hour to one of `count` recurring slots, indexed from 0."""

    sql: str
    count: int


ANY_HOUR = SeasonalSlots("0", 1)
HOUR_OF_DAY = SeasonalSlots(f"hour({HOUR})", 24)
HOUR_OF_WEEK = SeasonalSlots(f"weekday({HOUR}) * 24 + hour({HOUR})", 7 * 24)
HOUR_OF_DAY_TYPE = SeasonalSlots(
    f"int(weekday({HOUR}) >= 5) * 24 + hour({HOUR})", 2 * 24
)
HOUR_IN_MONTH = SeasonalSlots(f"(month({HOUR}) - 1) * 24 + hour({HOUR})", 12 * 24)


@dataclass(frozen=True)
class SeasonalMean:
    """The expanding mean of a measure over all earlier hours in the same slot."""

    measure: str
    slots: SeasonalSlots


@dataclass(frozen=True)
class Formula:
    """A feature derived arithmetically from other features. `compute` must work on both Spark columns and arrays."""

    compute: Callable
    operands: tuple[Feature, ...]


@dataclass(frozen=True)
class MeanOfNonNull:
    """The mean of the non-null operands."""

    operands: tuple[Feature, ...]


Feature = (
    Calendar | Lag | Rolling | ExponentialMean | SeasonalMean | Formula | MeanOfNonNull
)
FeatureSet = Mapping[str, Feature]


def get_base_features(features: Iterable[Feature]) -> list[Feature]:
    """Return the distinct base (non-derived) features required to compute `features`."""
    base_features: list[Feature] = []
    for feature in features:
        base_features += (
            get_base_features(feature.operands)
            if isinstance(feature, Formula | MeanOfNonNull)
            else [feature]
        )
    return list(dict.fromkeys(base_features))


def is_network_wide(feature: Feature) -> bool:
    """Return whether a feature is computed from the total across all series rather than from a single series."""
    return isinstance(feature, Lag | Rolling) and feature.measure in (
        NETWORK_DEMAND,
        NETWORK_ENERGY,
    )
