"""Select exact order statistics from groups of any size in two scans.

The first scan builds a mergeable quantile sketch per group (Greenwald and Khanna, "Space-efficient online computation
of quantile summaries", 2001). Its guaranteed error bound yields a *bracket*: lower and upper bounds on the value at
each rank. The second scan clamps every value outside the brackets to the edge of an adjacent one. This preserves the
sort order, and therefore the values at the requested ranks, while leaving only about 1% of the values distinct per
rank. Those distinct values are then counted and sorted.

All functions require non-null `keys`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import typed_literal
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.ordering import add_row_number

MAX_SORTED_VALUES = 100_000
SLICES = 256


def fits_in_one_task(count: int) -> bool:
    """Return whether `count` values can be collected and sorted in memory by a single task."""
    return count <= MAX_SORTED_VALUES


def sketch(name: str) -> Column:
    """Aggregate a column into `n`, `mean`, `min_value`, `max_value` and `cuts`, its equal-frequency bucket boundaries.

    Each boundary has a rank error of at most half a bucket. `cuts` is null for groups with few values per bucket.
    """
    value = F.col(f"`{name}`")
    n = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    levels = typed_literal([i / SLICES for i in range(1, SLICES)], "array<double>")
    boundaries = F.when(n > 4 * SLICES, F.percentile_approx(value, levels, 2 * SLICES))
    mean = (
        F.when(min_value == max_value, min_value).otherwise(F.avg(value)).alias("mean")
    )
    return F.struct(
        n.alias("n"),
        mean,
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        boundaries.alias("cuts"),
    )


def tally(
    values: DataFrame, keys: Sequence[str], sketches: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Run the second scan: count each distinct `value` in the brackets around `ranks` as `size`, in sorted order.

    Rows with `side` -1 or 1 represent values clamped from below or above. `place` is the row number. `distances` and
    `squares` are the sums of absolute and squared deviations from the group mean, normalized by the group's range.
    """
    ranks_by_group = ranks.groupBy(*keys).agg(
        F.sort_array(F.collect_set("rank")).alias("ranks")
    )
    lower_sql = (
        f"coalesce(get(cuts, int(floor((rank - 1) * {SLICES} / n)) - 2), min_value)"
    )
    upper_sql = f"coalesce(get(cuts, int(ceil((rank + 2) * {SLICES} / n))), max_value)"
    brackets = F.expr(
        f"array_distinct(transform(ranks, rank -> struct({lower_sql} AS low, {upper_sql} AS high)))"
    )
    bounds = brackets["low"].alias("lows"), brackets["high"].alias("highs")
    groups = sketches.join(ranks_by_group, list(keys)).select(
        *keys, *bounds, "mean", F.expr("max_value - min_value AS range")
    )
    groups = measure(groups, most=F.max(F.size("lows")))

    # Binary search for the last bracket whose lower bound is <= the value, unrolled so that Spark can use codegen.
    values = lookup(values.select(*keys, "value"), groups, keys).withColumn(
        "at", F.lit(0)
    )
    for step in (
        2**power for power in reversed(range((groups.figures.most or 0).bit_length()))
    ):
        values = values.withColumn(
            "at", F.expr(f"IF(get(lows, at + {step}) <= value, at + {step}, at)")
        )
    clamped = values.selectExpr(
        *keys,
        "greatest(least(value, highs[at]), lows[at]) AS value",
        "int(value > highs[at]) - int(value < lows[at]) AS side",
        "ifnull(try_divide(abs(value - mean), range), 0) AS distance",
    )
    agg_exprs = (
        "count(*) AS size",
        "sum(distance) AS distances",
        "sum(distance * distance) AS squares",
    )
    sort_keys = [*keys, "value", "side"]
    value_counts, _ = add_row_number(
        clamped.groupBy(*sort_keys).agg(*map(F.expr, agg_exprs)), "place", sort_keys
    )
    return value_counts


def select_values_at_ranks(
    value_counts: DataFrame, keys: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Add to `ranks` the `value` at each zero-based `rank` of its sorted group, using the output of `tally`.

    Each rank is resolved to a page of rows and then to a row, so no task computes a running sum over more than a page.
    """
    page_keys = [*keys, "page"]
    value_counts = value_counts.withColumn(
        "page", F.expr(f"place DIV {MAX_SORTED_VALUES}")
    )
    page_ranks = checkpoint(
        _locate_ranks(
            ranks,
            value_counts.groupBy(*page_keys).agg(F.sum("size").alias("size")),
            keys,
            "page",
        )
    )
    page_rows = lookup(
        value_counts.drop("distances", "squares"),
        page_ranks.select(*page_keys).distinct(),
        page_keys,
    )
    value = F.when(F.col("side") == 0, F.col("value")).otherwise(
        F.raise_error("A sketch broke its error bound.")
    )
    return _locate_ranks(page_ranks, page_rows, page_keys, "place").select(
        *ranks.columns, value.alias("value")
    )


def _locate_ranks(
    ranks: DataFrame, segments: DataFrame, partition_keys: Sequence[str], order: str
) -> DataFrame:
    """Join each rank to the segment of its group that contains it, and make `rank` relative to that segment's start."""
    rank = F.col("rank")
    size = F.col("size")
    offset = F.col("below")
    segments = segments.withColumn(
        "below",
        F.sum(size).over(Window.partitionBy(*partition_keys).orderBy(order)) - size,
    )
    matched = ranks.join(segments, list(partition_keys)).filter(
        (offset <= rank) & (rank < offset + size)
    )
    return matched.withColumn("rank", rank - offset).drop("below", "size")
