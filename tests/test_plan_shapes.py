"""Tests for the physical plan properties that determine query scalability."""

import re
import threading
import time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from plugcast import runtime
from plugcast.features import catalog, table
from plugcast.features.examples import FeatureDataset
from plugcast.llm.packing import pack_chunks
from plugcast.models.preparation import CategoryLookup, assign_one_hot_indices
from plugcast.operators import cleaning, ranking, splits
from plugcast.plans import inputs
from plugcast.queries import features, forecasts, reports, sessions, usage
from plugcast.queries.tables import load_log, load_network
from plugcast.sources.session_log import read_session_log
from plugcast.sources.tables import stream_table
from plugcast.streaming import jobs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        usage.station_hour_panel,
        features.rolling_demand,
        features.ewm_features,
        features.expanding_means,
    ],
)
def test_series_features_add_no_shuffles_beyond_the_panel(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (1, 3)
    assert "Python" not in plan and "SinglePartition" not in plan


def test_cleaning_parses_each_date_once(spark, data_dir, plan_of):
    assert (
        plan_of(sessions.clean_sessions(spark, data_dir)).count("regexp_replace(") == 1
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(run_id," in plan_of(forecasts.top_station_days(spark, data_dir))
    blend_plan = plan_of(reports.blend_predictions(spark, data_dir))
    assert "EqualTo(task_name,demand)" in blend_plan and "actual" not in blend_plan


def test_tables_are_broadcast_only_below_size_thresholds(
    spark, data_dir, plan_of, monkeypatch
):
    panel_df = load_network(spark, data_dir).panel

    def count_broadcast_joins() -> tuple[int, int]:
        joined_df = panel_df.join(
            runtime.lookup_table(panel_df.groupBy("station_name").count()),
            "station_name",
        )
        network_features_df = table.add_features(
            panel_df, catalog.pick(catalog.CORE_FEATURES, ["global_lag_1h_sessions"])
        )
        return tuple(
            count_operators(plan_of(df), "BroadcastHashJoin")
            for df in (joined_df, network_features_df)
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert count_broadcast_joins() == (1, 1)
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 10)
        monkeypatch.setattr(table, "MAX_BROADCAST_HOURS", 10)
        assert count_broadcast_joins() == (0, 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_partition_count_scales_with_feature_count(spark, data_dir, monkeypatch):
    network = load_network(spark, data_dir)
    monkeypatch.setattr(inputs, "VALUES_PER_TASK", 10 * network.panel.count())
    assert [
        network.panel_with_room(num_features).rdd.getNumPartitions()
        for num_features in (0, 94, 194)
    ] == [2, 10, 20]


def test_wide_rows_are_never_shuffled_by_location(spark, data_dir, plan_of):
    panel_df = runtime.checkpoint(load_network(spark, data_dir).panel)
    indices_df = runtime.checkpoint(assign_one_hot_indices(panel_df, lit(True)))
    large_lookup_df, small_lookup_df = (
        CategoryLookup(indices_df, is_small).join_to(panel_df, "slot", ["a", "b"])
        for is_small in (False, True)
    )
    wide_shuffles = re.findall(
        r"Exchange\nInput .*total_energy_kwh.*\nArguments: (\w+\(\w+)",
        plan_of(large_lookup_df),
    )
    assert wide_shuffles in ([], ["hashpartitioning(_series"])
    assert large_lookup_df.exceptAll(
        small_lookup_df.select(large_lookup_df.columns)
    ).isEmpty()


def test_folds_rank_only_boundary_hours(spark, data_dir, monkeypatch):
    monkeypatch.setattr(splits, "with_rank", Mock(wraps=splits.with_rank))
    assert (
        len(splits.ExpandingFolds(load_network(spark, data_dir).panel, 5).folds()) == 5
    )
    assert [
        call.args[0].select("hour_ts").distinct().count()
        for call in splits.with_rank.call_args_list
    ] == [5]


def test_duplicates_are_aggregated_before_rejected_rows_are_ranked(
    spark, data_dir, plan_of
):
    plan = plan_of(cleaning.get_rejected_rows(load_log(spark, data_dir)))
    assert count_operators(plan, "Window") == count_operators(plan, "Sort") == 1
    assert (
        plan.index(") HashAggregate")
        < plan.index(") Exchange")
        < plan.index(") Window")
    )


def test_csv_without_multiline_records_is_splittable(spark, results):
    results.write_csv(
        "names",
        spark.range(5000, numPartitions=1).selectExpr("'a,' || id AS station_name"),
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        log_df = read_session_log(spark, results.path_of("names"), "csv")
        for df in (log_df, results.read_csv(["names"], "station_name string")):
            assert df.rdd.getNumPartitions() > 1 and df.distinct().count() == 5000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_streams_use_rocksdb_state_store_in_any_spark_session(
    spark, data_dir, tmp_path
):
    stream_df = stream_table(spark.newSession(), data_dir, "charging_sessions")
    query = jobs.CleanSessionsJob(stream_df, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_nested_jobs_share_one_concurrency_limit(spark):
    active_threads, concurrency_samples = set(), []

    def run_task() -> int:
        active_threads.add(threading.get_ident())
        time.sleep(0.05)
        concurrency_samples.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return 1

    assert (
        runtime.run_concurrently(
            spark, [lambda: runtime.run_concurrently(spark, [run_task] * 6)] * 6
        )
        == [[1] * 6] * 6
    )
    assert 1 < max(concurrency_samples) <= runtime.MAX_CONCURRENT_JOBS


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_path(
        spark, "anything"
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def measure_bytes_written(spark, action):
    """Run `action` and return its result and the total size of the files it adds to the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    result = action()
    return result, sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )


def test_low_cardinality_features_compress_to_under_one_byte_per_value(spark):
    features = {
        f"x{n}": expr(f"sqrt(nullif(pmod(xxhash64(id, {n}), 16), 0) + {n}.5D)")
        for n in range(20)
    }
    dataset = FeatureDataset.assemble(
        spark.range(20_000).withColumns(features), features
    )
    compacted, bytes_written = measure_bytes_written(spark, dataset.compacted)
    assert bytes_written < 20 * 20_000
    assert sorted(compacted.rows.collect()) == dataset.rows.collect()


def test_study_data_is_stored_as_parquet(spark, data_dir, plan_of, monkeypatch):
    monkeypatch.setattr(
        inputs,
        "STUDY_CANDIDATES",
        catalog.pick(catalog.CORE_FEATURES, ["lag_1h_sessions"]),
    )
    assert (
        count_operators(
            plan_of(load_network(spark, data_dir).study_data.train.rows), "Scan parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        features.expanding_means,
        features.ewm_features,
        features.rolling_energy,
        features.momentum_ratio_features,
        features.rolling_demand,
    ],
)
def test_series_feature_partition_count_scales_with_panel_rows(
    spark, data_dir, plan_of, monkeypatch, query
):
    monkeypatch.setattr(
        inputs,
        "ROWS_PER_TASK",
        usage.station_hour_panel(spark, data_dir).count() / 10.5,
    )
    assert re.search(
        r"hashpartitioning\(station_name#\d+, location_name#\d+, 11\)",
        plan_of(query(spark, data_dir)),
    )


def test_train_features_are_not_computed_for_test_hours(spark, data_dir, plan_of):
    network = load_network(spark, data_dir)
    selected_features = catalog.pick(catalog.CORE_FEATURES, ["station_share_lag_24h"])
    train_df = network.train_examples(selected_features).rows
    plan = plan_of(train_df)
    assert re.search(r"Condition : .* < \d{4}-\d\d-\d\d", plan).start() < plan.index(
        "lag(session_count"
    )
    assert sorted(train_df.collect()) == sorted(
        network.examples(selected_features).where(network.split.is_train).rows.collect()
    )


@pytest.mark.parametrize("within", [[], ["side"]])
def test_ranked_rows_are_not_reshuffled_after_sort(spark, plan_of, within):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ranked_df = ranking.with_rank(
        session.range(100).withColumn("side", col("id") % 2), ["id"], "rank", within
    )
    assert count_operators(plan_of(ranked_df), "BroadcastHashJoin") == 1
    assert [row["rank"] for row in sorted(ranked_df.collect())] == [
        n // (1 + len(within)) + 1 for n in range(100)
    ]


def test_busy_hours_are_sorted_by_series_within_partitions(spark, data_dir):
    busy_hours_df = load_network(spark, data_dir).busy_hours
    keys = busy_hours_df.select(
        spark_partition_id(), "station_name", "location_name", "hour_ts"
    ).collect()
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("broadcast_bytes", [0, runtime.MAX_BROADCAST_BYTES])
def test_packing_materializes_chunk_tokens_only_once(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    random_tokens_expr = "unhex(array_join(transform(sequence(1, 100), n -> sha2(id || ' ' || n, 256)), '')) AS token_ids"
    chunks_df = spark.range(300).selectExpr(
        "nullif(id % 7, 0) AS doc_id",
        "0 AS piece",
        "800L AS length",
        random_tokens_expr,
    )
    packed_df, bytes_written = measure_bytes_written(
        spark, lambda: pack_chunks(chunks_df)
    )
    assert bytes_written < 1.2 * 300 * 3200
    rows = packed_df.collect()
    assert sorted(row["token_ids"] for row in rows) == sorted(
        row["token_ids"] for row in chunks_df.collect()
    )
    assert sorted(row[-2:] for row in rows) == [
        (sequence, offset) for sequence in range(150) for offset in (0, 800)
    ]
