import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewise.plans.arrays import create_small_dataframe
from placewise.sources.merges import append_new_keys, read_latest_rows
from placewise.sources.outputs import (
    append,
    list_current_dirs,
    exists,
    load,
    load_with_partition_columns,
    store,
    list_stale_dirs,
)
from tests.comparing import collect_sorted_rows


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "id bigint, name string")


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "id", "IF(id = 99, raise_error('stop'), 'x') AS name"
    )


def test_store_writes_plain_parquet_and_preserves_existing_readers_and_unrelated_files(
    spark, tmp_path, out
):
    previous_df = store(pairs(spark, (1, "old")), out, "t")
    previous_dirs = list_current_dirs(spark, out, "t")
    (tmp_path / "out/t/notes.txt").write_text("not ours")

    store(previous_df.withColumn("name", F.lit("new")), out, "t")

    assert pq.read_table(
        *list_current_dirs(spark, out, "t"), partitioning=None
    ).to_pylist() == [{"id": 1, "name": "new"}]
    assert collect_sorted_rows(load(spark, out, "t")) == [
        (1, "new")
    ] and collect_sorted_rows(previous_df) == [(1, "old")]
    assert (
        list_stale_dirs(spark, out, "t") == previous_dirs
        and (tmp_path / "out/t/notes.txt").exists()
    )


def test_failed_write_leaves_output_unchanged(spark, out):
    store(pairs(spark, (1, "a")), out, "t")
    with pytest.raises(Exception, match="stop"):
        store(make_failing_df(spark), out, "t", partition_by="name")
    assert collect_sorted_rows(load(spark, out, "t")) == [(1, "a")]


def test_load_raises_for_missing_output_but_reads_empty_partitioned_output(spark, out):
    assert not exists(spark, out, "t")
    with pytest.raises(FileNotFoundError):
        load(spark, out, "t")
    store(pairs(spark), out, "t", partition_by="name")
    assert (
        load(spark, out, "t").columns == ["id", "name"]
        and load(spark, out, "t").isEmpty()
    )


def test_batch_replay_is_idempotent_after_failure_or_success(spark, out):
    append(pairs(spark, (1, "a")), out, "t", batch=0)
    with pytest.raises(Exception, match="stop"):
        append(make_failing_df(spark), out, "t", batch=1)
    for _ in range(2):
        append(pairs(spark, (2, "b")), out, "t", batch=1)
    assert collect_sorted_rows(load(spark, out, "t")) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("first, second", [(store, append), (append, store)])
def test_mixing_store_and_append_raises(spark, out, first, second):
    first(pairs(spark), out, "t")
    with pytest.raises(ValueError, match="whole"):
        second(pairs(spark), out, "t")


def test_append_new_keys_skips_existing_keys(spark, out):
    for rows in ([], [(1, "a"), (5, "e")], [(5, "again"), (3, "c")], []):
        append_new_keys(pairs(spark, *rows), out, "t", "id")
    assert collect_sorted_rows(load(spark, out, "t")) == [(1, "a"), (3, "c"), (5, "e")]


def test_append_new_keys_prunes_partitions_between_late_and_recent_ids(
    spark, tmp_path, out
):
    append_new_keys(
        pairs(spark, (1, "early"), (5_500_000, "between"), (2**62, "recent")),
        out,
        "t",
        "id",
    )
    # Corrupt the middle partition so that the test fails if it is read.
    [middle_file] = tmp_path.glob("out/t/*/*/id_range=5/*.parquet")
    middle_file.write_text("not Parquet")

    append_new_keys(
        pairs(spark, (1, "again"), (2, "late"), (2**62 + 1, "new")), out, "t", "id"
    )

    affected_df = load_with_partition_columns(spark, out, "t").filter("id_range != 5")
    assert [name for _, name in collect_sorted_rows(affected_df, "id", "name")] == [
        "early",
        "late",
        "recent",
        "new",
    ]


def test_read_latest_rows_orders_multi_digit_batch_ids_numerically(spark, out):
    append(pairs(spark, (1, "first"), (2, "first")), out, "t", batch=9)
    for _ in range(2):
        append(pairs(spark, (2, "changed"), (3, "new")), out, "t")
    assert collect_sorted_rows(read_latest_rows(spark, out, "t", ["id"])) == [
        (1, "first"),
        (2, "changed"),
        (3, "new"),
    ]
