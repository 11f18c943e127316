"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.plans.checkpoints import Measured, measure

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
MAX_HOT_KEYS = 10_000

# Enough for a column name and twenty numeric values.
SHORT_ROW_BYTES = 256


def lookup(
    facts: DataFrame,
    dimension: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a dimension table with few rows per key.

    The dimension is measured first and broadcast if it is small enough. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its row count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or drops rows of its left side; it cannot be a {how} join."
        )
    if isinstance(dimension, DataFrame):
        dimension = measure(dimension)
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension.frame), list(keys), how)
    return salted_join(facts, dimension.frame, keys, how)


def can_broadcast(table: Measured) -> bool:
    """Return whether a table is within the broadcast size threshold."""
    return table.size_in_bytes <= BROADCAST_BYTES


def group_for_broadcast(bytes_by_part: Mapping[str, int]) -> list[list[str]]:
    """Pack the parts of a table into groups within the broadcast threshold. An oversized part gets its own group."""
    groups, remaining_bytes = [], 0
    for part, size in sorted(bytes_by_part.items()):
        if not groups or size > remaining_bytes:
            groups.append([])
            remaining_bytes = BROADCAST_BYTES
        groups[-1].append(part)
        remaining_bytes -= size
    return groups


def with_size_bound(
    dimension: DataFrame, max_rows: int, row_bytes: int = SHORT_ROW_BYTES
) -> DataFrame | Measured:
    """Attach a caller-guaranteed size bound if it is small enough to broadcast, so that `lookup` skips measuring."""
    max_bytes = max_rows * row_bytes
    return (
        Measured(dimension, max_rows, max_bytes)
        if max_bytes <= BROADCAST_BYTES
        else dimension
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `facts` in proportion to its row count.

    If a dimension column already holds the fact row count per key, pass its name as `counts` to avoid an extra scan.
    """
    # Match keys by hash so that a skewed null key is salted too. Keys outside the top MAX_HOT_KEYS
    # are joined without salting; each accounts for less than 1 / MAX_HOT_KEYS of the rows.
    key_hash = F.xxhash64(*keys)
    count_source, row_count = (
        (dimension.filter(F.col(counts) > ROWS_PER_SALT), F.sum(counts))
        if counts
        else (facts, F.count("*"))
    )
    hot_keys = (
        count_source.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(row_count / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = measure(hot_keys)
    if not hot_keys.rows:
        return facts.join(dimension, list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys.frame), "_key", "left"
        )

    # Salting by input partition ID also distributes duplicate rows, and is deterministic across task retries.
    num_salts = F.coalesce("_salts", F.lit(1))
    left = with_salt_count(facts.withColumn("_source", F.spark_partition_id()))
    left = left.withColumn("_salt", F.pmod("_source", num_salts)).drop(
        "_key", "_salts", "_source"
    )
    right = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left.join(right.drop("_key", "_salts"), [*keys, "_salt"], how).drop("_salt")
