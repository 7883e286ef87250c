"""Datasets of assembled feature vectors, used as input to audits and models."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr

from plugcast.columns import MissingColumnsError, require_columns
from plugcast.functions.arrays import unpack_vector
from plugcast.operators.quantiles import Histogram
from plugcast.operators.tallies import Vectors
from plugcast.runtime import checkpoint, stored

INPUTS = "inputs"


@dataclass(frozen=True)
class FeatureDataset:
    """A DataFrame whose features are assembled in the `inputs` array column, in the order of `features`.

    Training makes many passes over the data. Using one array instead of up to 180 columns keeps each query plan
    small and lets a row's features be copied as a single block. Non-finite values are treated as null.

    Datasets read mostly by Python tasks may store the array as packed bytes. The `inputs` property handles both formats.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def assemble(
        cls, df: DataFrame, features: Iterable[str], keep: Iterable[str] | None = None
    ) -> FeatureDataset:
        """Assemble the feature columns into an array, passing through the columns in `keep` (default: all others)."""
        feature_names = tuple(features)
        require_columns(df, feature_names)
        passthrough_columns = (
            [name for name in df.columns if name not in feature_names]
            if keep is None
            else keep
        )
        elements_sql = ", ".join(f"double(`{name}`)" for name in feature_names)
        return cls(
            df.select(
                *passthrough_columns,
                expr(f"CAST(array({elements_sql}) AS array<double>) AS {INPUTS}"),
            ),
            feature_names,
        )

    @property
    def inputs(self) -> Column:
        """The features as an array of doubles."""
        return (
            unpack_vector(INPUTS)
            if dict(self.rows.dtypes)[INPUTS] == "binary"
            else col(INPUTS)
        )

    def with_rows(self, rows: DataFrame) -> FeatureDataset:
        return FeatureDataset(rows, self.features)

    def where(self, condition: Column) -> FeatureDataset:
        return self.with_rows(self.rows.where(condition))

    def checkpointed(self) -> FeatureDataset:
        return self.with_rows(checkpoint(self.rows))

    def compacted(self) -> FeatureDataset:
        """Like `checkpointed`, but store each feature as a Parquet column, which is smaller on disk but slower to write."""
        feature_columns = [f"_input{index}" for index in range(len(self.features))]
        unpacked_df = self.rows.withColumn(INPUTS, self.inputs)
        wide_df = unpacked_df.selectExpr(
            "*",
            *(
                f"{INPUTS}[{index}] AS {name}"
                for index, name in enumerate(feature_columns)
            ),
        )
        assembled = FeatureDataset.assemble(
            stored(wide_df.drop(INPUTS), "examples"), feature_columns
        )
        return self.with_rows(assembled.rows.select(self.rows.columns))

    def with_feature(self, name: str) -> FeatureDataset:
        """Append an existing column to the feature vector."""
        return FeatureDataset(
            self.rows.withColumn(INPUTS, concat(self.inputs, array(name))),
            (*self.features, name),
        )

    def positions(self, features: Iterable[str]) -> list[int]:
        """Return the indices of the given features in `inputs`."""
        index_by_name = {name: index for index, name in enumerate(self.features)}
        feature_names = list(features)
        if missing := [name for name in feature_names if name not in index_by_name]:
            raise MissingColumnsError(missing)
        return [index_by_name[name] for name in feature_names]

    def feature(self, name: str) -> Column:
        return self.inputs[self.positions([name])[0]]

    def vectors(self) -> Vectors:
        """Return the feature values, using the feature index as the group key."""
        return Vectors.of(self.rows, INPUTS, len(self.features))

    @cached_property
    def _census(self) -> tuple[dict[int, Histogram], int]:
        return self.vectors().histograms()

    @property
    def count(self) -> int:
        """The row count, computed in the same pass as the histograms."""
        return self._census[1]

    @cached_property
    def histograms(self) -> dict[str, Histogram]:
        """The histogram of each non-empty feature, reused for audits, medians and tree binning."""
        return {
            self.features[index]: histogram
            for index, histogram in self._census[0].items()
        }
