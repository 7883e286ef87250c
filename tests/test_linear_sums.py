"""Tests for the sufficient statistics used to fit linear models."""

import tracemalloc

import numpy as np
import pyarrow as pa

from plugcast.functions.arrays import pack_matrix_rows
from plugcast.models.linear import _make_moments_mapper
from plugcast.operators.partials import unpacked


def test_moments_mapper_holds_at_most_two_copies_of_batch_features():
    values = np.random.default_rng(0).choice(
        [1.0, 2.0, 5.0, np.nan, np.inf], (6000, 80)
    )
    key_columns = {
        "station_name": ["A", None, "B"] * 2000,
        "location_name": ["N", "S"] * 3000,
    }
    batch = pa.record_batch(
        {
            **key_columns,
            "first_fit": [0] * 6000,
            "inputs": pack_matrix_rows(values),
            "target": [3.0] * 6000,
        }
    )
    tracemalloc.start()
    sums, cross_products = _make_moments_mapper(list(range(80)), np.full((1, 80), 2.0))(
        [batch]
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    vectors = np.column_stack(
        [np.ones(6000), np.where(np.isfinite(values), values - 2, 0), np.full(6000, 3)]
    )
    np.testing.assert_array_equal(
        unpacked(cross_products["partial"][0]), (vectors.T @ vectors).ravel()
    )
    totals = {
        (row["station_name"], row["location_name"]): row["totals"]
        for row in sums.to_pylist()
    }
    assert totals == {
        key: vectors[n::6].sum(axis=0).tolist()
        for n, key in zip(range(6), zip(*key_columns.values()))
    }
    assert peak_bytes < 2.5 * values.nbytes
