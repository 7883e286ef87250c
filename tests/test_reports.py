"""Tests for error metrics, reports on stored results and request scoring. All values are synthetic."""

import json
import math

import pyarrow.parquet as pq
import pytest
from plugcast.models.terms import Term, read_terms
from plugcast.queries import models
from plugcast.runtime import create_small_dataframe

TERMS = [Term("intercept", 1, 0.5), Term("lag", 4, 2.0), Term("Zeta.x", 0, -1.0)]


def test_accepted_requests_are_scored_with_saved_model_terms(spark, data_dir):
    terms = [
        Term(**term)
        for term in pq.read_table(f"{data_dir}/model_terms.parquet").to_pylist()
    ]
    requests = pq.read_table(f"{data_dir}/scoring_requests.parquet").to_pydict()
    payloads = dict(zip(requests["request_id"], requests["payload"]))
    responses = models.score_requests(spark, data_dir).collect()
    assert sorted(response.request_id for response in responses) == sorted(payloads)
    accepted = [response for response in responses if response.status == "ok"]
    assert len(accepted) > len(responses) / 2
    for response in accepted:
        features = json.loads(payloads[response.request_id])["features"]
        raw_prediction = sum(
            weight * (fill if features.get(name) is None else float(features[name]))
            for name, fill, weight in terms
        )
        assert response.predicted_session_count == pytest.approx(max(raw_prediction, 0))


def test_scoring_raises_without_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        models.score_requests(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No saved model"):
        read_terms(
            create_small_dataframe(
                spark, [], "feature string, fill_value double, weight double"
            )
        )
