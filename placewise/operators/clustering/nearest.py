"""Exact nearest-neighbour join with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import (
    bounding_box,
    typed_literal,
    squared_distance,
    squared_distance_to_box,
)
from placewise.plans.checkpoints import measure
from placewise.plans.joins import with_size_bound, lookup
from placewise.plans.parallel import task_count

GRID_AXES = 6
GRID_SCALE_FACTOR = 4
MAX_LEVELS = 8

# Kept small because a query point can join to thousands of bounding boxes per level, and each task sorts all its rows.
QUERY_POINTS_PER_TASK = 128


def find_nearest_neighbours(
    queries: DataFrame, targets: DataFrame, dimensions: int, finest: float
) -> DataFrame:
    """Return the nearest target's `name` and `distance` for each distinct `vector` in `queries`.

    `targets` must have `name` and `vector` columns; ties go to the smallest name. Targets are indexed in a hierarchical
    grid with minimum cell size `finest`. Each query descends level by level, pruning bounding boxes that are farther
    away than a target it has already found, so it is finally compared only with the targets in a few cells.
    """
    distinct_targets = targets.groupBy(F.col("vector").alias("target")).agg(
        F.min("name").alias("name")
    )
    measured_targets = measure(
        distinct_targets,
        low=F.min(F.array_min("target")),
        high=F.max(F.array_max("target")),
    )
    origin = measured_targets.figures.low or 0.0
    extent = (measured_targets.figures.high or 0.0) - origin
    finest = max(finest, extent / GRID_SCALE_FACTOR**MAX_LEVELS)
    num_levels = next(
        count
        for count in range(1, MAX_LEVELS + 2)
        if finest * GRID_SCALE_FACTOR**count > extent
    )

    def cell_id(level: str) -> Column:
        axes = range(min(dimensions, GRID_AXES))
        index_exprs = (
            f"floor((target[{axis}] - {origin}D) / ({finest}D * pow({GRID_SCALE_FACTOR}, {level})))"
            for axis in axes
        )
        return F.expr(f"xxhash64({level}, {', '.join(index_exprs)})")

    # GRID_SCALE_FACTOR ** GRID_AXES bounds both the children per cell and the number of top-level cells.
    boxes = (
        measured_targets.frame.withColumn(
            "level", F.explode(F.lit(list(range(num_levels))))
        )
        .groupBy("level", cell_id("level").alias("cell"))
        .agg(
            *bounding_box("target", dimensions),
            F.min("target").alias("witness"),
            F.collect_set(cell_id("greatest(level - 1, 0)")).alias("children"),
        )
    )
    boxes = measure(
        boxes,
        top=F.collect_set(F.when(F.col("level") == num_levels - 1, F.col("cell"))),
    )

    # Use a surrogate key: Spark normalizes floating-point keys, causing another shuffle into possibly few partitions.
    keyed_queries = measure(
        queries.select("vector", F.monotonically_increasing_id().alias("probe"))
    )
    num_partitions = task_count(
        queries.sparkSession, keyed_queries.rows, QUERY_POINTS_PER_TASK
    )
    query_cols = ["probe", "vector"]
    box_distance = squared_distance_to_box("vector", dimensions).alias("to_box")
    witness_distance = squared_distance("vector", "witness", dimensions).alias(
        "to_witness"
    )
    top_cells = typed_literal(boxes.figures.top, "array<bigint>")
    # Partition by query ID up front so the traversal needs no shuffle as long as the boxes can be broadcast.
    frontier = keyed_queries.frame.repartition(num_partitions, "probe").withColumn(
        "cell", F.explode(top_cells)
    )
    for level in reversed(range(num_levels)):
        frontier = (
            lookup(frontier, boxes, ["cell"])
            .select(*query_cols, "cell", box_distance, witness_distance)
            .repartition(num_partitions, "probe")
            .withColumn(
                "best_seen", F.min("to_witness").over(Window.partitionBy("probe"))
            )
            .filter("to_box <= best_seen")
            .select(*query_cols, "cell")
        )
        if level:
            frontier = lookup(frontier, boxes, ["cell"]).select(
                *query_cols, F.explode("children").alias("cell")
            )
    distance = F.sqrt(squared_distance("vector", "target", dimensions)).alias(
        "distance"
    )
    candidates = lookup(
        measured_targets.frame.withColumn("cell", cell_id("0")), frontier, ["cell"]
    ).select(*query_cols, distance, "name")
    # A numeric min needs no sort, so find it first and sort only the targets at that distance to break ties by name.
    min_distances = with_size_bound(
        candidates.groupBy("probe").agg(F.min("distance").alias("least")),
        keyed_queries.rows,
    )
    nearest = lookup(candidates, min_distances, ["probe"]).filter("distance = least")
    return nearest.groupBy("vector").agg(
        F.min("distance").alias("distance"), F.min("name").alias("name")
    )
