"""Hilbert curve sharding over multiple metadata columns, using only native Spark expressions.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small bounding box, and a
filter on any of the columns can skip most files using min/max statistics. A plain sort only helps its leading column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.vectors import typed_literal
from placewise.llm.corpus import row_as_struct
from placewise.plans.ordering import add_row_number

MAX_DIMENSIONS = 6
MAX_BITS = 10


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int = 16,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` columns. Shard row counts differ by at most one.

    Each dimension, of any sortable atomic type, is bucketed by exact quantiles into `2**bits` cells; nulls go in
    the first. Rows are sorted by Hilbert index, then by the tie-breaker columns in `ties`, and split into `shards`
    contiguous ranges; `slot` is the zero-based position within a shard. A skewed value can span several shards.
    Duplicate rows get adjacent positions. With fewer rows than shards, some shards are empty; empty input returns no
    rows. Existing columns with the three output names are overwritten; all others, even long texts, are preserved.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and shards >= 1
        and ties
    ):
        raise ValueError(
            f"Give 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits, a shard and a column for ties."
        )
    tie_columns = [F.col(name).alias(f"tie_{i}") for i, name in enumerate(ties)]
    tie_names = [f"tie_{i}" for i in range(len(ties))]
    cells = [
        _find_cell_index(
            F.col(name), _cell_lower_bounds(df, name, ties[-1], bits), bits
        )
        for name in dimensions
    ]
    row_struct = row_as_struct(df, ["curve_index", "shard", "slot"])
    indexed_df = df.select(row_struct, F.array(*cells).alias("cells"), *tie_columns)
    indexed_df = indexed_df.withColumn(
        "curve_index", hilbert_index(F.col("cells"), len(dimensions), bits)
    ).drop("cells")

    ranked_df, row_count = add_row_number(
        indexed_df, "rank", ["curve_index", *tie_names]
    )
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"CAST(rank * {shards} DIV {max(row_count, 1)} AS int)")
    )
    first_rank_sql = f"(shard * {row_count}L + {shards - 1}) DIV {shards}"
    return sharded_df.selectExpr(
        "row.*", "curve_index", "shard", f"rank - {first_rank_sql} AS slot"
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the pruning manifest: each shard's row count (`rows`) and the `low` and `high` bounds per dimension."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard. Each file holds a contiguous range of the curve.

    The output of `assign_shards` is already in curve order, so there is no shuffle and many tasks can write one shard.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: Column, n_dims: int, bits: int) -> Column:
    """Compute the Hilbert index of the grid coordinates in `cells`, each of which is `bits` bits wide."""
    transitions = typed_literal(_build_hilbert_state_table(n_dims), "array<int>")
    n_corners = 2**n_dims

    def apply_transition(acc: Column, bit: Column) -> Column:
        corner = sum(F.bit_get(cells[axis], bit) * 2**axis for axis in range(n_dims))
        transition = transitions[acc.state * n_corners + corner]
        index = acc["index"] * n_corners + transition % n_corners
        return F.struct(
            index.alias("index"), F.shiftright(transition, n_dims).alias("state")
        )

    initial_acc = F.expr("named_struct('index', 0L, 'state', 0)")
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_acc, apply_transition
    )["index"]


def _build_hilbert_state_table(n_dims: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton and Rau-Chaplin, "Compact Hilbert indices" (2008).

    A state encodes the corner where the curve enters a cube and the axis along which it crosses it. Entry
    `state * n_corners + corner` holds that sub-cube's state times `n_corners`, plus its rank in traversal order.
    """
    n_corners = 2**n_dims
    gray_codes = [rank ^ (rank >> 1) for rank in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return ((corner << shift) | (corner >> (n_dims - shift))) % n_corners

    transitions = [0] * (n_corners * n_dims * n_corners)
    for state in range(n_corners * n_dims):
        entry, axis = divmod(state, n_dims)
        for rank in range(n_corners):
            child_entry = gray_codes[(rank - 1) & ~1] if rank else 0
            odd_rank = (rank - 1) | 1
            child_axis = (odd_rank ^ (odd_rank + 1)).bit_length() - 1 if rank else 0
            child_state = (entry ^ rotate_left(child_entry, axis + 1)) * n_dims + (
                axis + child_axis + 1
            ) % n_dims
            transitions[
                state * n_corners + (entry ^ rotate_left(gray_codes[rank], axis + 1))
            ] = (child_state * n_corners + rank)
    return transitions


def _cell_lower_bounds(
    df: DataFrame, dimension: str, tie_breaker: str, bits: int
) -> Column:
    """Return an array of each cell's lower bound. Also sorting by `tie_breaker` spreads skewed values across tasks."""
    values_df = df.select(
        F.col(dimension).alias("value"), F.col(tie_breaker).alias("key")
    ).filter("value IS NOT NULL")
    ranked_df, row_count = add_row_number(values_df, "rank", ["value", "key"])
    ranks = [cell * row_count >> bits for cell in range(2**bits)]
    value_by_rank = dict(
        ranked_df.filter(f"rank IN ({', '.join(map(str, ranks))})")
        .selectExpr("rank", "string(value)")
        .collect()
    )
    lower_bounds = typed_literal(
        [value_by_rank.get(rank) for rank in ranks], "array<string>"
    )
    return lower_bounds.cast(
        f"array<{values_df.schema['value'].dataType.simpleString()}>"
    )


def _find_cell_index(value: Column, lower_bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most `value`."""
    strides = F.lit([2**bit for bit in reversed(range(bits))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda cell, stride: F.when(
            lower_bounds[cell + stride] <= value, cell + stride
        ).otherwise(cell),
    )
