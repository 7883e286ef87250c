"""Test distributed quantiles, ranking, sampling and partial sums against single-node reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from plugcast.operators import partials, quantiles, ranking
from tests.samples import to_pandas, to_spark


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=20_000),
        np.r_[np.zeros(9_000), rng.lognormal(0, 20, 11_001)],
        1e20 + rng.integers(0, 10**9, 20_000) * 1e5,
        np.r_[1 + np.arange(9_000) * 2.0**-52, 1.001],
        np.array([1.0, 2.0, 3.0, 10.0]),
        np.array([-5.0]),
    ]
    pdf = pd.concat(
        pd.DataFrame({"group": group_id, "value": values})
        for group_id, values in enumerate(groups)
    )
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    actual = quantiles.exact_quantiles(
        to_spark(spark, pdf).repartition(4), probabilities
    )
    for group_id, values in enumerate(groups):
        np.testing.assert_allclose(
            actual[group_id], np.quantile(values, probabilities), rtol=1e-14
        )


def test_quantile_ignores_non_finite_values(spark):
    df = to_spark(spark, pd.DataFrame({"x": [np.nan, np.inf, 1.0, 3.0]}))
    assert quantiles.exact_quantile(df, "x", 0.5) == 2
    assert quantiles.exact_quantile(df.where("x IS NULL"), "x", 0.5) is None


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_are_consecutive_across_partitions(spark, uncoalesced):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "team": rng.choice(["hot", "b", None], 3000, p=[0.8, 0.1, 0.1]),
            "x": rng.random(3000),
        }
    )
    ranked = to_pandas(
        ranking.with_rank(to_spark(spark, pdf), [desc("x")], "place", within=["team"])
    )
    assert len(ranked) == len(pdf)
    assert (
        ranked.place.tolist()
        == ranked.groupby("team", dropna=False).x.rank(ascending=False).tolist()
    )


def test_sample_is_exact_deterministic_and_uniform(spark):
    df = spark.range(100_000)
    sample = to_pandas(ranking.exact_sample(df, ["id"], 20_000), "id").id
    assert sample.nunique() == len(sample) == 20_000
    assert sample.equals(
        to_pandas(ranking.exact_sample(df.repartition(7), ["id"], 20_000), "id").id
    )
    assert not sample.equals(
        to_pandas(ranking.exact_sample(df, ["id"], 20_000, seed=1), "id").id
    )
    np.testing.assert_allclose(
        np.bincount(sample // 10_000) / len(sample), 0.1, atol=0.01
    )
    assert ranking.exact_sample(spark.range(5), ["id"], 10).count() == 5


def test_partial_sums_are_merged_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 3)

    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert partials.PartialSums(spark.range(0, 1000, 1, 11)).of(
        count_and_sum
    ).tolist() == [1000, 499_500]
    assert partials.PartialSums(spark.range(0)).of(count_and_sum) is None
