from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from placewise.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.building import preserves_conflicting_columns, table


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = F.array(
        *(F.shiftright("id", bits * axis) % 2**bits for axis in range(dimensions))
    )
    grid = spark.range(2 ** (bits * dimensions)).select(
        hilbert_index(cells, dimensions, bits), cells
    )
    indexes, path = zip(*sorted(grid.collect()))
    assert indexes == tuple(range(len(path)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_curve(bits):
    """Return 2D grid cells in Hilbert order, built from four lower-order curves with the first and last reflected."""
    if not bits:
        return [(0, 0)]
    half = 2 ** (bits - 1)
    subcurve = reference_hilbert_curve(bits - 1)
    middle = [(x + x_offset, y + half) for x_offset in (0, half) for x, y in subcurve]
    return [
        *((y, x) for x, y in subcurve),
        *middle,
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def test_assign_shards_matches_reference_implementation(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, int(rng.zipf(1.5)) if n % 9 else None, f"s{rng.integers(12)}", "old")
        for n in range(203)
    ]
    columns = [
        sorted(row[axis] for row in rows if row[axis] is not None) for axis in (1, 2)
    ]
    lower_bounds = [
        [values[cell * len(values) // 8] for cell in range(8)] for values in columns
    ]

    def sort_key(row):
        cells = (
            0 if value is None else bisect_right(bounds, value) - 1
            for bounds, value in zip(lower_bounds, row[1:])
        )
        return reference_hilbert_curve(3).index(tuple(cells)), row[0]

    sharded = assign_shards(
        table(spark, rows, "doc_id bigint, x bigint, y string, slot string"),
        ["x", "y"],
        5,
        bits=3,
    )

    shards = [rank * 5 // len(rows) for rank in range(len(rows))]
    sorted_keys = sorted(map(sort_key, rows))
    expected = [
        (*sorted_keys[rank], shard, rank - shards.index(shard))
        for rank, shard in enumerate(shards)
    ]
    assert (
        sorted(sharded.select("curve_index", "doc_id", "shard", "slot").collect())
        == expected
    )


def test_shard_bounds_allow_data_skipping_on_either_dimension(spark, out):
    grid = spark.range(1024).selectExpr(
        "id AS doc_id", "exp(id % 32) AS x", "format_string('s%02d', id DIV 32) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], shards=16, bits=5), out)

    bounds = compute_shard_bounds(spark.read.parquet(out), ["x", "y"]).collect()

    assert [row.rows for row in bounds] == [64] * 16
    assert sum(row.x.low <= np.exp(12) <= row.x.high for row in bounds) == 4
    assert sum(row.y.low <= "s30" <= row.y.high for row in bounds) == 4


@pytest.mark.parametrize("count", [3, 101])
def test_nulls_duplicates_and_skew_give_balanced_shards_with_contiguous_slots(
    spark, count
):
    rows = [(None, None, None), (1, "", None), (1, "", None), (2, "x" * 100_000, None)]
    rows = [*rows, *((n, "common", None) for n in range(4, count))][:count]
    df = table(spark, rows, "doc_id bigint, text string, shard double")

    actual = assign_shards(df, ["text", "shard"], shards=7).collect()

    sizes = Counter(row.shard for row in actual)
    assert {sizes[shard] for shard in range(7)} == {
        count // 7,
        count // 7 + 1,
    } and sizes.total() == count
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }
    assert preserves_conflicting_columns(actual)
