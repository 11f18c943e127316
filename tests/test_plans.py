import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from placewise.plans import joins
from placewise.plans.checkpoints import measure, new_scratch_dir, get_checkpoint_dir
from placewise.plans.joins import lookup
from placewise.plans.ordering import add_row_number, add_group_row_number
from placewise.plans.parallel import once, run_concurrently
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a third have a null key."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 250)
    dimension_df = spark.range(1000).selectExpr("id % 900 AS key", "id AS payload")
    assert_same_rows(
        lookup(skewed, dimension_df, ["key"], how),
        skewed.join(dimension_df, "key", how),
    )


def test_salted_lookup_spreads_hot_keys_over_tasks(
    spark, skewed, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 250)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = lookup(skewed, spark.range(10).toDF("key"), ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_key = (
        joined_df.filter("key = 7 OR key IS NULL")
        .groupBy("key")
        .agg(F.count_distinct("task"))
    )
    assert all(task_count >= 4 for _, task_count in tasks_per_key.collect())


def test_lookup_broadcasts_by_measured_size_not_by_row_count(
    spark, skewed, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    for width, is_broadcast in ((1, True), (5000, False)):
        dimension_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {width}) AS name"
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(lookup(skewed, dimension_df, ["key"]))
        ) == is_broadcast


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900, numPartitions=5).selectExpr(
        "899 - id AS value", "int(id < 100) AS team"
    )
    numbered_df, count = add_row_number(df, "at", ["value"])
    assert (collect_sorted_rows(numbered_df, "value", "at"), count) == (
        [(i, i) for i in range(900)],
        900,
    )
    for max_rows, uses_window in ((900, True), (10**9, False)):
        group_numbered_df = add_group_row_number(df, "at", "team", ["value"], max_rows)
        assert collect_sorted_rows(group_numbered_df, "value", "at") == [
            (i, i % 800) for i in range(900)
        ]
        assert ("Window" in get_query_plan(group_numbered_df)) == uses_window


def test_measured_size_includes_nested_values(spark):
    nested_df = spark.range(1).selectExpr(
        "array(struct(repeat('x', 5000), sequence(1L, 1000L)), NULL) AS nested"
    )
    assert 13_000 < measure(nested_df).size_in_bytes < 14_000


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    measured = measure(spark.range(5), top=F.max("id"))
    assert (measured.rows, measured.figures.top) == (5, 4)
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert new_scratch_dir(spark, "job").startswith(checkpoint_dir)
    assert new_scratch_dir(spark, "job") != new_scratch_dir(spark, "job")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_steps_run_concurrently_and_share_memoized_results(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    calls = []

    class MemoizedCalculator:
        @once
        def square(self, number):
            calls.append(number)
            return number**2

    calculator = MemoizedCalculator()

    def run_step():
        start_barrier.wait()
        return calculator.square(3)

    assert run_concurrently(spark, run_step, run_step) == [9, 9]
    assert calls == [3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
