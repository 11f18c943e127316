"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are quantized to integers and grouped, in id order, into small blocks. Each block stores its vectors (the
forward index) and the min and max of each component, which give an upper bound on their scores. A query scans blocks
in descending bound order and stops when the bound falls below its k-th score. Pruning effectiveness depends on
how similar the vectors within a block are; the result is always exact.

A *segment* is the set of blocks searched by one task, and its bounds prune the shuffle in the same way. A query first
probes the segment with the highest bound, then only those whose bound reaches the k-th score from that first probe.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from placewise.plans.arrays import from_matrix, to_matrix
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.ordering import add_row_number
from placewise.plans.parallel import get_core_count

VECTORS_PER_BLOCK = 32
COMPONENTS_PER_TASK = 2**21
MAX_BOUNDS_PER_BATCH = 2**20

_SENTINEL_SCORE = np.iinfo(np.int64).min + 1
_SEGMENT_BOUNDS_SCHEMA = "segment bigint, lows array<bigint>, highs array<bigint>"
_PROBE_SCHEMA = (
    "query_id bigint, vector array<bigint>, floor bigint, segment bigint, bound bigint"
)
_BLOCK_SCHEMA = "segment bigint, ids array<bigint>, forward array<bigint>, lows array<bigint>, highs array<bigint>"


def search_top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to `floor(scale * x)`, and the score is the
    inner product of those integers; shorter vectors are zero-padded. Ties go to the smaller id, and a query never
    matches its own id. Rows with a null id or vector, or a null or non-finite component, are dropped.
    Duplicate rows count once. Raises ValueError if a score could overflow 64 bits.
    Vectors are never truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    quantized_candidates = _quantize_vectors(candidates, scale)
    quantized_queries = _quantize_vectors(queries, scale)
    width = max(
        quantized_candidates.figures.width or 1, quantized_queries.figures.width or 1
    )
    if (quantized_candidates.figures.peak or 0) * (
        quantized_queries.figures.mass or 0
    ) >= 2**63:
        raise ValueError(
            "Inner products of these vectors may overflow 64 bits; use a smaller scale."
        )

    num_segments = max(
        math.ceil(quantized_candidates.rows * width / COMPONENTS_PER_TASK),
        get_core_count(candidates.sparkSession),
    )
    num_query_groups = max(
        math.ceil(quantized_queries.rows * width / COMPONENTS_PER_TASK), 1
    )
    padded_vector = F.expr(
        f"concat(vector, array_repeat(0L, {width} - size(vector))) AS vector"
    )
    ranked, num_candidates = add_row_number(
        quantized_candidates.frame.select("vec_id", padded_vector), "rank", ["vec_id"]
    )
    segmented = ranked.selectExpr(
        f"rank * {num_segments} DIV {max(num_candidates, 1)} AS segment",
        "vec_id",
        "vector",
    )
    blocks = checkpoint(
        segmented.groupBy("segment").applyInArrow(_build_blocks, _BLOCK_SCHEMA)
    )
    segment_bounds = checkpoint(
        blocks.drop("ids", "forward")
        .groupBy("segment")
        .applyInArrow(_compute_segment_bounds, _SEGMENT_BOUNDS_SCHEMA)
    )
    num_buckets = math.ceil(num_segments * width / COMPONENTS_PER_TASK)

    initial_queries = quantized_queries.frame.select(
        F.col("vec_id").alias("query_id"),
        padded_vector,
        F.lit(_SENTINEL_SCORE).alias("floor"),
    )
    bound_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("bound"), "segment")
    )
    first_probes = _plan_segment_probes(
        initial_queries.withColumn("seen", F.lit(-1)),
        num_query_groups,
        segment_bounds,
        num_buckets,
        best_only=True,
    )
    first_probes = checkpoint(
        first_probes.withColumn("promise", bound_rank)
        .filter("promise = 1")
        .drop("promise")
    )
    first_matches = checkpoint(_search(first_probes, blocks, k, width))

    kth_scores = first_matches.groupBy("query_id").agg(
        F.expr(f"IF(count(*) = {k}, min(score), NULL) AS kth")
    )
    followup_queries = first_probes.join(kth_scores, "query_id", "left")
    followup_queries = followup_queries.selectExpr(
        "query_id", "vector", "ifnull(kth, floor) AS floor", "segment AS seen"
    )
    matches = first_matches.union(
        _search(
            _plan_segment_probes(
                followup_queries, num_query_groups, segment_bounds, num_buckets
            ),
            blocks,
            k,
            width,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _plan_segment_probes(
    queries: DataFrame,
    num_query_groups: int,
    segment_bounds: DataFrame,
    num_buckets: int,
    best_only: bool = False,
) -> DataFrame:
    """Pair each query with the segments whose `bound` reaches its `floor`, excluding the one already `seen`.

    Query groups are cogrouped with buckets of segment bounds (two vectors per segment), so no blocks are shuffled.
    """

    def select_probes(query_group: pa.Table, bucket: pa.Table) -> pa.Table:
        if not (len(query_group) and len(bucket)):
            return pa.table({})
        segments = bucket["segment"].to_numpy()
        probe_batches = []
        lows = to_matrix(bucket["lows"])
        highs = to_matrix(bucket["highs"])
        for batch in query_group.to_batches(
            max(MAX_BOUNDS_PER_BATCH // len(bucket), 1)
        ):
            bounds = _compute_upper_bounds(to_matrix(batch["vector"]), lows, highs)
            should_probe = (bounds >= batch["floor"].to_numpy()[:, None]) & (
                segments != batch["seen"].to_numpy()[:, None]
            )
            rows, columns = (
                (np.arange(len(batch)), bounds.argmax(axis=1))
                if best_only
                else np.nonzero(should_probe)
            )
            probes = batch.select(["query_id", "vector", "floor"]).take(rows)
            probe_batches.append(
                probes.append_column("segment", segments[columns]).append_column(
                    "bound", bounds[rows, columns]
                )
            )
        return pa.Table.from_batches(probe_batches)

    query_keys = (
        f"pmod(xxhash64(query_id), {num_query_groups}) AS group",
        f"explode(sequence(0L, {num_buckets - 1})) AS shelf",
    )
    segment_keys = (
        f"explode(sequence(0L, {num_query_groups - 1})) AS group",
        f"segment % {num_buckets} AS shelf",
    )
    # Re-alias the columns so Spark can disambiguate the two sides when they share lineage.
    left = queries.selectExpr("*", *query_keys)
    right = segment_bounds.toDF(*segment_bounds.columns).selectExpr("*", *segment_keys)
    return (
        left.groupBy("group", "shelf")
        .cogroup(right.groupBy("group", "shelf"))
        .applyInArrow(select_probes, _PROBE_SCHEMA)
    )


def _search(visits: DataFrame, blocks: DataFrame, k: int, width: int) -> DataFrame:
    """Return each probe's top `k` in its segment. Segments are salted by probe count, with blocks replicated per salt."""

    def search_segment(probes: pa.Table, segment_blocks: pa.Table) -> pa.Table:
        index = BlockIndex(segment_blocks)
        matches = [np.empty((3, 0), np.int64)]
        for batch in filter(
            len, probes.to_batches(max(MAX_BOUNDS_PER_BATCH // len(segment_blocks), 1))
        ):
            ids = batch["query_id"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            matches.append(index.search(ids, to_matrix(batch["vector"]), k, min_scores))
        return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])

    salt_counts = measure(
        visits.groupBy("segment").agg(
            F.ceil(F.count("*") * width / COMPONENTS_PER_TASK).alias("lanes")
        )
    )

    def group_by_salted_segment(df: DataFrame, salt_expr: str) -> GroupedData:
        salted = lookup(df, salt_counts, ["segment"]).selectExpr(
            "*", f"{salt_expr} AS lane"
        )
        return salted.toDF(*salted.columns).groupBy("segment", "lane")

    replicated_blocks = group_by_salted_segment(
        blocks, "explode(sequence(0L, lanes - 1))"
    )
    cogrouped = group_by_salted_segment(
        visits, "pmod(xxhash64(query_id), lanes)"
    ).cogroup(replicated_blocks)
    return cogrouped.applyInArrow(
        search_segment, "query_id bigint, vec_id bigint, score bigint"
    )


class BlockIndex:
    """Block-max index over one segment. `blocks_scored` counts the (query, block) pairs that were not pruned."""

    def __init__(self, blocks: pa.Table):
        self.lows = to_matrix(blocks["lows"])
        self.highs = to_matrix(blocks["highs"])
        self.ids = [ids.values.to_numpy() for ids in blocks["ids"]]
        self.forward = [
            flat.values.to_numpy().reshape(-1, self.lows.shape[1])
            for flat in blocks["forward"]
        ]
        self.peak = max(float(self.highs.max()), -float(self.lows.min()))
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: ArrayLike = _SENTINEL_SCORE,
    ) -> np.ndarray:
        """Return each query's top `k` matches that reach `min_scores`, as three rows: query ids, candidate ids, scores.

        Queries scan their ranked blocks in rounds of doubling size, so one matrix product serves all queries that
        need the same block.
        """
        # Doubles multiply much faster than integers and represent every integer below 2**53 exactly.
        if np.abs(queries, dtype=float).sum(axis=1).max() * self.peak < 2**53:
            queries = queries.astype(float)
        bounds = _compute_upper_bounds(queries, self.lows, self.highs)
        block_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        block_rounds = np.log2(block_ranks.T + 1).astype(np.int8)
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        for round_index in range(block_rounds.max() + 1):
            should_score = (block_rounds == round_index) & (
                bounds.T >= np.maximum(scores[:, -1], min_scores)
            )
            if not should_score.any():
                break
            for block in np.flatnonzero(should_score.any(axis=1)):
                rows = np.flatnonzero(
                    should_score[block] & (bounds[:, block] >= scores[:, -1])
                )
                self.blocks_scored += len(rows)
                block_scores = (
                    queries[rows] @ self.forward[block].T.astype(queries.dtype)
                ).astype(np.int64)
                block_scores[query_ids[rows, None] == self.ids[block]] = _SENTINEL_SCORE
                can_improve = block_scores.max(axis=1) >= scores[rows, -1]
                rows = rows[can_improve]
                block_scores = block_scores[can_improve]
                merged_ids = np.hstack(
                    [ids[rows], np.broadcast_to(self.ids[block], block_scores.shape)]
                )
                merged_scores = np.hstack([scores[rows], block_scores])
                top_indices = np.lexsort((merged_ids, -merged_scores))[:, :k]
                ids[rows], scores[rows] = np.take_along_axis(
                    merged_ids, top_indices, 1
                ), np.take_along_axis(merged_scores, top_indices, 1)
        is_match = (scores != _SENTINEL_SCORE) & (scores.T >= min_scores).T
        return np.stack(
            [query_ids[np.nonzero(is_match)[0]], ids[is_match], scores[is_match]]
        )


def make_blocks(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Build one row per `VECTORS_PER_BLOCK` consecutive vectors, with their `ids`, `forward` index, `lows` and `highs`."""
    block_starts = np.arange(0, len(ids), VECTORS_PER_BLOCK)
    offsets = np.append(block_starts, len(ids)).astype(np.int32)
    return pa.table(
        {
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "forward": pa.ListArray.from_arrays(
                offsets * vectors.shape[1], vectors.ravel()
            ),
            "lows": from_matrix(np.minimum.reduceat(vectors, block_starts)),
            "highs": from_matrix(np.maximum.reduceat(vectors, block_starts)),
        }
    )


def _compute_upper_bounds(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return (np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T).astype(
        np.int64
    )


def _compute_segment_bounds(blocks: pa.Table) -> pa.Table:
    lows = to_matrix(blocks["lows"]).min(axis=0)
    highs = to_matrix(blocks["highs"]).max(axis=0)
    return pa.table(
        {"segment": blocks["segment"][:1], "lows": [lows], "highs": [highs]}
    )


def _build_blocks(segment: pa.Table) -> pa.Table:
    ordered = segment.sort_by("vec_id")
    blocks = make_blocks(ordered["vec_id"].to_numpy(), to_matrix(ordered["vector"]))
    return blocks.append_column("segment", segment["segment"][: len(blocks)])


def _quantize_vectors(vectors: DataFrame, scale: int) -> Measured:
    """Quantize valid rows to `vec_id` and `vector`; measure the max `width`, magnitude (`peak`) and L1 norm (`mass`)."""
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    quantize_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return measure(
        valid_vectors.selectExpr(
            "bigint(vec_id) AS vec_id", f"{quantize_expr} AS vector"
        ).distinct(),
        width=F.max(F.size("vector")),
        peak=F.expr(
            "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
        ),
        mass=F.expr("max(aggregate(vector, 0D, (mass, x) -> mass + abs(double(x))))"),
    )
