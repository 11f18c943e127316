"""DBSCAN neighbour search that avoids materialising neighbour pairs in dense regions.

With a fixed radius, the number of neighbours per point grows with the data, so a naive self-join is
quadratic. Two steps avoid this, both of them exact:

1. `find_patches` sorts sites (weighted points) along a space-filling curve and clusters small blocks of them.
   A site with enough neighbours in its block is a confirmed core point, and connected core points always share
   a cluster. Two different curves give overlapping blocks, so nearly all of a dense region merges into one
   partial cluster, called a *patch*.
2. `find_patch_edges` finds the remaining neighbours, which lie in different patches, with a grid join. Only
   boundary sites take part, and dense boundaries are split into tiles of bounded size. Two adjacent dense
   patches need only one pair within the radius to be connected, which `closest_pair` searches for by bisection.

Sites have `cohort`, `eps`, `min_samples`, a unique `site` id, `vector` and `weight`. Functions also take
the site `count`, an upper bound on the size of every table with one row per site, patch or box.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.vectors import (
    bounding_box,
    squared_distance,
    squared_distance_to_box,
    z_order_index,
)
from placewise.operators.clustering.closest_pair import come_within
from placewise.operators.components import connected_components
from placewise.plans.arrays import squared_distances, to_matrix
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import with_size_bound, lookup
from placewise.plans.ordering import add_row_number
from placewise.plans.parallel import task_count

GRID_AXES = 6
CURVE_LEVELS = 6
STRETCH = 1024
TILE_SIDE = 1024
CHUNK_SITES = 16_384
CHUNK_PAIRS_PER_TASK = 32
PAIRS_PER_TASK = 20_000_000
MAX_SKIPPED_PATCHES = 2_000

# Relative margin that exceeds any rounding error. Pairs this close to the radius are left to the exact distance check.
MARGIN = 1e-6

_BOX_KEY = ("cell", "dst", "box")
_UNCONFIRMED_RANK = -1
_MAX_RANK = 2**63 - 1


def estimate_point_bytes(dimensions: int) -> int:
    """Return an upper bound on the size in bytes of a row with up to three vectors and a few scalars."""
    return 160 + 24 * dimensions


def find_patches(sites: DataFrame, count: int, dimensions: int) -> DataFrame:
    """Add `surely_core` and `patch`, the smallest id among connected core sites. Other sites use their own id."""
    sort_keys = ["cohort", "curve", "region", "position", "tiebreak"]
    sorted_sites = (
        sites.withColumn("curve", F.explode(F.lit([0, 1])))
        .withColumns(
            {**_z_order_columns(dimensions), "tiebreak": F.xxhash64("site", "curve")}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*sites.columns, "curve")
    )
    with_roots = sorted_sites.mapInArrow(
        _assign_local_clusters, f"{sorted_sites.schema.toDDL()}, root bigint"
    )
    # A site that is a core point on both curves forms an edge between its two local clusters.
    with_roots = checkpoint(
        with_roots.groupBy(*sites.columns).agg(
            F.min("root").alias("src"), F.max("root").alias("dst")
        )
    )
    merged = lookup(
        with_roots,
        connected_components(with_roots, max_edges=count).renamed(node="src"),
        ["src"],
        "left",
    )
    return checkpoint(
        merged.selectExpr(
            *sites.columns,
            "src IS NOT NULL AS surely_core",
            "coalesce(component, src, site) AS patch",
        )
    )


def find_patch_edges(
    patched_sites: DataFrame, count: int, dimensions: int
) -> DataFrame:
    """Return edges (`src`, `dst`, `dst_is_sure`) between patches that have sites within `eps` of each other.

    An edge between two confirmed core patches appears in one direction only. Any other site appears as `src`
    with every adjacent patch: `neighbours` is then its neighbour count in that patch, and `needed` is the
    number of neighbours it requires to be a core point.
    """
    # Confirmed core sites only search higher-ranked patches, so a cohort's largest patch skips the search entirely.
    patch, rank = F.col("patch"), F.col("rank")
    is_largest = patch.isin(_find_largest_patches(patched_sites))
    ranked_sites = patched_sites.withColumn(
        "rank",
        F.when(is_largest, _MAX_RANK)
        .when(F.col("surely_core"), patch)
        .otherwise(_UNCONFIRMED_RANK),
    )
    axes = range(min(dimensions, GRID_AXES))
    targets = _assign_grid_cell(ranked_sites, axes)
    probes = _explode_neighbour_cells(ranked_sites.filter(rank < _MAX_RANK), axes)

    # Join a probe to the sites in a box only if their bounding box is within `eps` of it.
    cell_patch_keys = ["cell", "dst", "target_rank"]
    box_aggs = (
        F.count("*").alias("sites"),
        F.min("target").alias("witness"),
        *bounding_box("target", dimensions),
    )
    boxes = (
        targets.groupBy(*cell_patch_keys, "box")
        .agg(*box_aggs)
        .groupBy(*cell_patch_keys)
    )
    boxes = boxes.agg(
        F.collect_list(F.struct("box", "sites", "witness", "low", "high")).alias(
            "boxes"
        )
    )
    confirms_edge = (rank != _UNCONFIRMED_RANK) & (
        F.sqrt(squared_distance("vector", "witness", dimensions)) <= F.col("eps")
    )
    searches = measure(
        lookup(
            probes,
            with_size_bound(boxes, count, estimate_point_bytes(dimensions)),
            ["cell"],
        )
        .filter(f"target_rank > rank OR (rank = {_UNCONFIRMED_RANK} AND src != dst)")
        .select(
            "cell", "dst", "src", "rank", "needed", "vector", "eps", F.inline("boxes")
        )
        .filter(F.sqrt(squared_distance_to_box("vector", dimensions)) <= F.col("eps"))
        .select(
            *_BOX_KEY,
            "sites",
            "src",
            "rank",
            "needed",
            "vector",
            "eps",
            confirms_edge.alias("proves_link"),
        ),
        pairs=F.sum("sites"),
    )

    def aggregate_edges(pairs: DataFrame) -> DataFrame:
        within_eps = pairs.filter(
            F.sqrt(squared_distance("vector", "target", dimensions)) <= F.col("eps")
        )
        return within_eps.groupBy("src", "needed", "dst", "dst_is_sure").agg(
            F.sum("weight").alias("neighbours")
        )

    if (searches.figures.pairs or 0) <= PAIRS_PER_TASK:
        return aggregate_edges(lookup(targets, searches, _BOX_KEY))
    # One pair of sites is enough to connect two core patches, so all other searches between them can be skipped.
    confirmed_edges = measure(
        searches.frame.filter("proves_link").select("src", "needed", "dst").distinct()
    )
    is_core = rank != _UNCONFIRMED_RANK
    core_edges = confirmed_edges.frame
    unresolved = lookup(searches.frame, confirmed_edges, ["src", "dst"], "left_anti")
    if (
        unresolved.filter(is_core).agg(F.sum("sites")).first()[0] or 0
    ) > PAIRS_PER_TASK:
        chunk_edges = compare_faces(
            unresolved.filter(is_core), targets, dimensions
        ).filter("is_link")
        core_edges = core_edges.union(
            chunk_edges.selectExpr("src", "0L", "dst").distinct()
        )
        unresolved = unresolved.filter(~is_core)
    return aggregate_edges(pairs_in_tiles(unresolved, targets)).union(
        core_edges.selectExpr("*", "true", "1L")
    )


def compare_faces(
    searches: DataFrame, targets: DataFrame, dimensions: int
) -> DataFrame:
    """Compare each pair of core patch chunks whose bounding boxes are within `eps` of each other.

    Returns `src`, `dst`, `is_link` and the number of `tests` performed. The probes and the targets of each box
    are split separately into spatially compact chunks of at most `CHUNK_SITES`.
    """
    matched_targets = lookup(
        targets, searches.select(*_BOX_KEY, "eps").distinct(), _BOX_KEY
    ).withColumnRenamed("target", "vector")
    src_chunks = _build_chunks(searches, [*_BOX_KEY, "src"], dimensions)
    dst_chunks = _build_chunks(matched_targets, _BOX_KEY, dimensions)
    chunk_counts = dst_chunks.groupBy(*_BOX_KEY).agg(F.count("*").alias("sites"))
    probes = lookup(
        src_chunks.selectExpr(
            *_BOX_KEY, "chunk", "low AS vector", "high AS top", "eps"
        ),
        chunk_counts,
        _BOX_KEY,
    )
    box_pairs = pairs_in_tiles(
        probes,
        dst_chunks.selectExpr(*_BOX_KEY, "chunk AS facing", "low AS target", "high"),
    )
    squared_gaps = (
        f"pow(greatest(target[{i}] - top[{i}], vector[{i}] - high[{i}], 0), 2)"
        for i in range(dimensions)
    )
    chunk_pairs = measure(
        box_pairs.filter(f"sqrt({' + '.join(squared_gaps)}) <= eps").select(
            "chunk", "facing"
        )
    )

    @F.arrow_udf("is_link boolean, tests bigint")
    def compare_chunks(
        src_coords: pa.Array, dst_coords: pa.Array, eps: pa.Array
    ) -> pa.Array:
        matrices = (
            [chunk.values.to_numpy().reshape(-1, dimensions) for chunk in side]
            for side in (src_coords, dst_coords)
        )
        return pa.StructArray.from_arrays(
            zip(*map(come_within, *matrices, eps.to_pylist())), ["is_link", "tests"]
        )

    with_coords = chunk_pairs.frame.join(src_chunks, "chunk").join(
        dst_chunks.selectExpr("chunk AS facing", "sites AS opposite"), "facing"
    )
    repartitioned = with_coords.repartition(
        task_count(searches.sparkSession, chunk_pairs.rows, CHUNK_PAIRS_PER_TASK),
        "chunk",
        "facing",
    )
    results = repartitioned.select(
        "src", "dst", compare_chunks("sites", "opposite", "eps").alias("outcome")
    )
    return results.select("src", "dst", "outcome.*")


def pairs_in_tiles(searches: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each search to the targets in its box, salting the join key to bound the number of pairs per task.

    `sites` must hold the box's target count. Each box is split into a grid of tiles, with searches hashed to
    rows and targets hashed to columns.
    """
    box_counts = searches.groupBy(*_BOX_KEY).agg(
        F.count("*").alias("probes"), F.max("sites").alias("targets")
    )
    box_counts = measure(box_counts, pairs=F.sum(F.col("probes") * F.col("targets")))
    num_partitions = task_count(
        searches.sparkSession, box_counts.figures.pairs or 0, PAIRS_PER_TASK
    )
    tile_keys = [*_BOX_KEY, "across", "down"]

    def salt_and_replicate(
        df: DataFrame,
        vector_col: str,
        count_col: str,
        other_count_col: str,
        axes: tuple[str, str],
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({vector_col}), ceil({count_col} / {TILE_SIDE})) AS {axes[0]}"
        replicate_expr = f"explode(sequence(0L, ceil({other_count_col} / {TILE_SIDE}) - 1)) AS {axes[1]}"
        return (
            lookup(df, box_counts, _BOX_KEY)
            .selectExpr(*df.columns, salt_expr, replicate_expr)
            .repartition(num_partitions, *tile_keys)
        )

    salted_searches = salt_and_replicate(
        searches, "vector", "probes", "targets", ("down", "across")
    )
    return salted_searches.join(
        salt_and_replicate(
            targets, "target", "targets", "probes", ("across", "down")
        ).hint("shuffle_hash"),
        tile_keys,
    )


def _build_chunks(sites: DataFrame, keys: Sequence[str], dimensions: int) -> DataFrame:
    """Chunk each group in Z-order, returning a unique `chunk` id, its bounding box and flattened coordinates as `sites`."""
    cell_exprs = [
        f"floor({_grid_coordinate_sql(axis)} * 512)"
        for axis in range(min(dimensions, GRID_AXES))
    ]
    with_position = sites.select(
        *keys, "eps", "vector", z_order_index(cell_exprs, 10).alias("position")
    )
    numbered, _ = add_row_number(with_position, "number", [*keys, "position", "vector"])
    chunk_aggs = F.min("number").alias("chunk"), F.flatten(
        F.collect_list("vector")
    ).alias("sites")
    grouped = numbered.groupBy(*keys, "eps", F.expr(f"number DIV {CHUNK_SITES} AS run"))
    return checkpoint(grouped.agg(*chunk_aggs, *bounding_box("vector", dimensions)))


def _assign_grid_cell(ranked_sites: DataFrame, axes: range) -> DataFrame:
    """Build the grid join's target side. Cells have side 2 * eps, so an eps-ball overlaps few; boxes have side eps."""
    return ranked_sites.selectExpr(
        f"xxhash64(cohort, {', '.join(f'floor({_grid_coordinate_sql(axis)})' for axis in axes)}) AS cell",
        f"xxhash64({', '.join(f'floor(2 * {_grid_coordinate_sql(axis)})' for axis in axes)}) AS box",
        "patch AS dst",
        "rank AS target_rank",
        "surely_core AS dst_is_sure",
        "vector AS target",
        "weight",
    )


def _explode_neighbour_cells(ranked_sites: DataFrame, axes: range) -> DataFrame:
    """Build the grid join's probe side: one row per site and cell its eps-ball overlaps, exploded axis by axis."""
    radius = (1 + MARGIN) / 2
    probes = ranked_sites.withColumn("slack", F.lit(radius**2))
    for axis in axes:
        x = _grid_coordinate_sql(axis)
        cell_col = f"cell_{axis}"
        gap = f"greatest({cell_col} - {x}, {x} - {cell_col} - 1, 0D)"
        cell_range = f"sequence(floor({x} - sqrt(slack)), floor({x} + sqrt(slack)))"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS {cell_col}")
        probes = probes.withColumn(
            "slack", F.expr(f"greatest(slack - {gap} * {gap}, 0D)")
        )
    return probes.selectExpr(
        f"xxhash64(cohort, {', '.join(f'cell_{axis}' for axis in axes)}) AS cell",
        "patch AS src",
        "IF(surely_core, 0, min_samples - weight) AS needed",
        "rank",
        "vector",
        "eps",
    )


def _grid_coordinate_sql(axis: int) -> str:
    return f"(vector[{axis}] / (2 * eps))"


def _find_largest_patches(patched_sites: DataFrame) -> list[int]:
    """Return the id of each cohort's largest patch. Omitting one affects performance but not results."""
    sizes = patched_sites.filter("surely_core").groupBy("cohort", "patch").count()
    return [
        patch
        for _, patch in sizes.groupBy("cohort")
        .agg(F.max_by("patch", "count"))
        .take(MAX_SKIPPED_PATCHES)
    ]


def _z_order_columns(dimensions: int) -> dict[str, Column]:
    """Return a coarse `region` and the Z-order `position` in it. The second curve shifts the grid and reverses its axes."""
    num_axes = min(dimensions, 63 // CURVE_LEVELS)
    shift = 2**CURVE_LEVELS / 3
    cell_exprs = [
        f"floor(vector[IF(curve = 0, {axis}, {dimensions - 1 - axis})] * 2 / eps + curve * {shift}D)"
        for axis in range(num_axes)
    ]
    region = ", ".join(f"shiftright({cell}, {CURVE_LEVELS})" for cell in cell_exprs)
    return {
        "region": F.expr(f"xxhash64({region})"),
        "position": z_order_index(cell_exprs, CURVE_LEVELS),
    }


def _assign_local_clusters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `root`, the smallest site id in the local cluster, or null if the site is not a core point within its block."""
    for batch in filter(len, batches):
        cohort = batch["cohort"].to_numpy()
        curve = batch["curve"].to_numpy()
        boundaries = (
            np.flatnonzero((cohort[1:] != cohort[:-1]) | (curve[1:] != curve[:-1])) + 1
        )
        for group_indices in np.split(np.arange(len(batch)), boundaries):
            for block_indices in np.array_split(
                group_indices, -(-len(group_indices) // STRETCH)
            ):
                block = batch.slice(block_indices[0], len(block_indices))
                yield block.append_column("root", _find_local_roots(block))


def _find_local_roots(block: pa.RecordBatch) -> pa.Array:
    vectors = to_matrix(block["vector"])
    site_ids = block["site"].to_numpy()
    weights = block["weight"].to_numpy().astype(float)
    adjacency = np.empty((len(site_ids), len(site_ids)), dtype=bool)
    neighbour_counts = np.empty(len(site_ids))
    for rows, sq_distances in squared_distances(vectors, vectors):
        adjacency[rows] = sq_distances <= (block["eps"][0].as_py() * (1 - MARGIN)) ** 2
        neighbour_counts[rows] = adjacency[rows] @ weights
    is_core = neighbour_counts >= block["min_samples"][0].as_py()

    roots = np.zeros_like(site_ids)
    unvisited = is_core.copy()
    while unvisited.any():
        min_id = site_ids[unvisited].min()
        frontier = np.flatnonzero(site_ids == min_id)
        while frontier.size:
            roots[frontier], unvisited[frontier] = min_id, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.array(roots, mask=~is_core)
