import pytest
from pyspark.sql import functions as F

from placewise.plans.arrays import create_small_dataframe
from placewise.sources.tables import VersionedTable
from tests.comparing import collect_sorted_rows


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "id bigint, name string")


@pytest.fixture
def by_parity(spark, out):
    return VersionedTable(spark, out, partition_by=F.col("id") % 2)


def test_replace_preserves_existing_readers_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = VersionedTable(spark, tmp_path, partition_by=F.col("id"))
    table.replace(pairs(spark, (1, "old")))
    previous_df, [previous_dir] = table.read(), table.folders()
    table.replace(previous_df.withColumn("name", F.lit("new")))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.folders()))
        == [(1, "new")]
    )
    assert collect_sorted_rows(previous_df) == [(1, "old")]
    assert table.unused_paths() == [
        previous_dir.removesuffix("/part=1"),
        f"{tmp_path}/versions/0000000001.json",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, by_parity):
    by_parity.replace(pairs(spark, (1, "a"), (2, "b")))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "IF(id = 99, raise_error('stop'), 'x') AS name"
    )
    with pytest.raises(Exception, match="stop"):
        by_parity.replace_partitions(failing_df, ["0", "1"])
    assert collect_sorted_rows(by_parity.read()) == [(1, "a"), (2, "b")]


def test_read_raises_for_missing_table_but_succeeds_for_empty_table(spark, by_parity):
    assert not by_parity.exists()
    with pytest.raises(FileNotFoundError):
        by_parity.read()
    by_parity.replace(pairs(spark))
    assert by_parity.read().columns == ["id", "name"] and by_parity.read().isEmpty()


def test_replace_partitions_rewrites_only_specified_partitions(spark, by_parity):
    by_parity.replace(pairs(spark, (1, "a"), (2, "b"), (None, "d")))
    even_files = by_parity.read(["0"]).inputFiles()
    changes_df = pairs(spark, (1, "changed"), (5, "added"))
    by_parity.replace_partitions(changes_df, by_parity.partitions_of(changes_df))
    assert collect_sorted_rows(by_parity.read()) == [
        (None, "d"),
        (1, "changed"),
        (2, "b"),
        (5, "added"),
    ]
    assert by_parity.read(["0"]).inputFiles() == even_files


def test_replace_partitions_with_empty_input_clears_partition(spark, by_parity):
    by_parity.replace(pairs(spark, (1, "a"), (2, "b")))
    by_parity.replace_partitions(pairs(spark), ["1"])
    assert collect_sorted_rows(by_parity.read()) == [(2, "b")]


def test_replace_partitions_raises_on_partition_or_schema_mismatch(
    spark, by_parity, out
):
    by_parity.replace(pairs(spark, (1, "a"), (2, "b")))
    with pytest.raises(ValueError, match="outside the partitions"):
        by_parity.replace_partitions(pairs(spark, (4, "even")), ["1"])
    with pytest.raises(ValueError, match="columns"):
        by_parity.replace_partitions(pairs(spark, (4, "even")).drop("name"), ["0"])
