"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

Documents that match on a band of their MinHash signatures form an LSH bucket. The bucket's *pivot* is its most
central member, the one with the largest total size across its shared buckets. All documents assigned to the same
pivot form a *pivot group*, so every candidate pair falls within some pivot group.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each group's members with its pivot. This connects most of any large cluster at linear cost.
3. Within each group, compare only pairs that are still in different connected components. For large groups, first
   prune most pairs by counting the shingles that each document shares with other components.

Comparisons run in tiles sized by document count and bytes. Candidate pairs are filtered with a sequential
Bayesian test on their signatures, then verified against their full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from placewise.llm.corpus import (
    select_texts_with_id,
    rebatch_by_text_bytes,
    to_utf8_bytes,
)
from placewise.llm.id_sets import IdSet, apply_dedup_decisions
from placewise.llm.minhash import HASH_BYTES, MinHashConfig
from placewise.operators.components import connected_components
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup, salted_join

# Target total weight per side of a tile. A document's weight is 1, plus 1 for every `WEIGHT_BYTES` of text.
TILE_SIDE = 256
WEIGHT_BYTES = 2**14


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row with a non-null id.

    `component_id` is the smallest id in the row's connected component, and the row with that id is kept. Null or
    blank texts have no shingles and match nothing. Duplicate rows are all returned, with the same decision.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_with_id(docs)
    hashed = checkpoint(_compute_signatures(texts, minhash))
    non_empty = hashed.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("twin"), F.max("doc_id").alias("last")
    )
    duplicates = lookup(
        non_empty.select("doc_id", "set_digest"),
        digest_groups.filter("twin < last"),
        ["set_digest"],
    )
    duplicates = measure(
        duplicates.filter("doc_id != twin").select("doc_id", "twin").distinct()
    )

    weights = non_empty.groupBy("doc_id").agg(F.max("weight").alias("weight"))
    groups = checkpoint(
        _build_pivot_groups(IdSet(duplicates.frame).drop(non_empty), minhash).join(
            weights, "doc_id"
        )
    )
    candidate_ids = IdSet(groups.selectExpr("explode(array(pivot, doc_id)) AS doc_id"))
    candidate_texts, signatures = (
        candidate_ids.keep(df).dropDuplicates(["doc_id"])
        for df in (texts, hashed.select("doc_id", "signature"))
    )
    candidates = checkpoint(candidate_texts.join(signatures, "doc_id"))

    pivot_edges = checkpoint(_links(_assign_pivot_tiles(groups), candidates, minhash))
    components = connected_components(pivot_edges)
    assignments = _assign_cross_component_tiles(
        _join_components(groups, "doc_id", components), candidates, minhash
    )
    cross_component_edges = measure(_links(assignments, candidates, minhash))
    if cross_component_edges.rows:
        components = connected_components(
            pivot_edges.union(cross_component_edges.frame)
        )

    result = lookup(
        hashed.select("doc_id", "n_shingles"), duplicates, ["doc_id"], "left"
    )
    result = _join_components(
        result.withColumn("twin", F.coalesce("twin", "doc_id")), "twin", components
    )
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, minhash))


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            encoded_texts = to_utf8_bytes(batch["text"])
            shingle_sets = [minhash.shingles(text) for text in encoded_texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash.signature(shingles) for shingles in shingle_sets
                    ],
                    "bytes": [len(text) for text in encoded_texts],
                }
            )

    schema = "doc_id bigint, n_shingles bigint, set_digest binary, signature binary, bytes bigint"
    weight = F.expr(f"least(1 + bytes DIV {WEIGHT_BYTES}, {TILE_SIDE})")
    return (
        texts.mapInArrow(hash_partition, schema)
        .withColumn("weight", weight)
        .drop("bytes")
    )


def _build_pivot_groups(signatures: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return distinct (`pivot`, `doc_id`) pairs that match each bucket's pivot with its other members."""
    band_bytes = minhash.rows * HASH_BYTES
    keys = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(minhash.bands)
    ]
    entries = signatures.selectExpr(
        "doc_id", f"explode(array({', '.join(keys)})) AS bucket"
    )
    shared_buckets = checkpoint(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("company")
    members = checkpoint(
        salted_join(entries, shared_buckets, ["bucket"], counts="size").select(
            "bucket", "doc_id", centrality
        )
    )

    pivot_id = F.max(F.struct("company", "doc_id"))["doc_id"]
    pivots = checkpoint(
        members.groupBy("bucket").agg(
            pivot_id.alias("pivot"), F.count("*").alias("size")
        )
    )
    with_pivots = salted_join(members, pivots, ["bucket"], counts="size")
    return with_pivots.filter("doc_id != pivot").select("pivot", "doc_id").distinct()


def _join_components(rows: DataFrame, node: str, components: Measured) -> DataFrame:
    joined = lookup(rows, components.renamed(node=node), [node], "left")
    return joined.withColumn("component", F.coalesce("component", node))


def _chunk_count(weight: Column) -> Column:
    return F.ceil(weight / TILE_SIDE)


def _assign_pivot_tiles(groups: DataFrame) -> DataFrame:
    """Assign documents to tiles that each compare a pivot with one chunk of its group."""
    sizes = measure(
        groups.groupBy("pivot").agg(_chunk_count(F.sum("weight")).alias("chunks"))
    )
    members = lookup(groups, sizes, ["pivot"]).selectExpr(
        "pivot", "pmod(xxhash64(doc_id), chunks) AS low", "doc_id"
    )
    pivots = sizes.frame.selectExpr(
        "pivot", "explode(sequence(0L, chunks - 1)) AS low", "pivot AS doc_id"
    )
    return members.union(pivots).selectExpr(
        "*", "-1L AS high", "doc_id AS component", "doc_id != pivot AS opposite"
    )


def _assign_cross_component_tiles(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Assign documents to tiles that cover the remaining pairs in each pivot group.

    A pair is skipped if both documents are in the largest component or both are low-overlap (`is_aloof`). `kind` is a
    bitmask of these two flags, so two kinds are compared only if they share no bit. Each chunk holds a single kind,
    equal to its chunk id modulo 4.
    """
    members = checkpoint(members.withColumn("is_aloof", F.lit(False)))
    split_groups = _find_multi_component_groups(members)
    if split_groups.figures.crowded:
        split_members = lookup(members, split_groups, ["pivot"])
        large_group_members = (
            split_members.filter("is_crowded").select("doc_id", "component").distinct()
        )
        low_overlap = _find_low_overlap_docs(
            lookup(candidates, large_group_members, ["doc_id"]), minhash
        )
        flagged = lookup(split_members, low_overlap, ["doc_id"], "left").withColumn(
            "is_aloof", F.col("is_loner").isNotNull()
        )
        members = checkpoint(
            flagged.filter("NOT is_crowded OR is_loner IS NOT TRUE").select(
                *members.columns
            )
        )
        split_groups = _find_multi_component_groups(members)

    chunk_ids_sql = "IF(kind & {0} = 0 AND chunks[{0}] > 0, sequence({0}L, 4 * chunks[{0}] - 1, 4), array())"
    assignments = lookup(members, split_groups, ["pivot"]).withColumn(
        "kind", F.expr("2 * int(component = main) + int(is_aloof)")
    )
    assignments = assignments.withColumn(
        "own", F.expr("kind + 4 * pmod(xxhash64(doc_id), chunks[kind])")
    )
    assignments = assignments.withColumn(
        "other",
        F.expr(f"explode(concat({', '.join(map(chunk_ids_sql.format, range(4)))}))"),
    )
    tile_keys = "pivot", "least(own, other) AS low", "greatest(own, other) AS high"
    return assignments.selectExpr(
        *tile_keys, "doc_id", "component", "own > other AS opposite"
    )


def _find_multi_component_groups(members: DataFrame) -> Measured:
    """Return pivot groups spanning multiple components, with the largest one (`main`) and chunk counts per kind."""
    weight_aggs = F.sum("weight").alias("size"), F.expr(
        "sum(weight * int(is_aloof)) AS aloof"
    )
    components = members.groupBy("pivot", "component").agg(*weight_aggs)
    largest = F.max(F.struct("size", "component", "aloof")).alias("top")
    groups = components.groupBy("pivot").agg(
        largest, F.sum("size").alias("all"), F.sum("aloof").alias("aloof")
    )
    kind_weights = (
        "all - aloof - top.size + top.aloof",
        "aloof - top.aloof",
        "top.size - top.aloof",
        "top.aloof",
    )
    split_groups = groups.filter("all > top.size").select(
        "pivot",
        F.col("top.component").alias("main"),
        F.array(*(_chunk_count(F.expr(weight)) for weight in kind_weights)).alias(
            "chunks"
        ),
        F.expr(f"all - top.size > {TILE_SIDE} AS is_crowded"),
    )
    return measure(split_groups, crowded=F.count_if("is_crowded"))


def _find_low_overlap_docs(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return documents that overlap so little with other components that no pair of them can add an edge.

    At threshold s, two matching sets share at least 2s / (1 + s) of the smaller set, so that one is never returned.
    A document sharing less than a fraction s of its shingles is flagged `is_loner`: it has no match outside its
    `component`. Templates and widely quoted passages fill buckets with non-matching texts, each of which may have its
    own near duplicates. This exact filter prunes them at linear cost, whereas pairwise comparison is quadratic.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingle_sets = [
                minhash.shingles(text).view(np.int64)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets)
            )

    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    shingled = checkpoint(
        docs.select("doc_id", "component", "text").mapInArrow(shingle_partition, schema)
    )
    exploded = shingled.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    common = (
        exploded.groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS is_common"))
        .filter("is_common")
    )
    flagged = lookup(exploded, common, ["shingle"], "left")
    counts = flagged.groupBy("doc_id").agg(
        F.count("*").alias("size"), F.count("is_common").alias("common")
    )
    low_overlap = counts.filter(
        f"{100 + minhash.percent} * common < {2 * minhash.percent} * size"
    )
    return low_overlap.selectExpr(
        "doc_id", f"100 * common < {minhash.percent} * size AS is_loner"
    )


def _links(
    seats: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return enough verified (`src`, `dst`) edges to preserve the connectivity of each tile's matching pairs.

    Each row of `seats` assigns a document to the tile that compares chunks `low` and `high` of a pivot group.
    `opposite` indicates which side of the tile the document is on.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint16
        ).reshape(len(tile), -1)
        components = tile["component"].to_numpy().copy()
        is_right = tile["opposite"].to_numpy()
        left = np.flatnonzero(~is_right)
        is_self_join = tile["low"][0] == tile["high"][0]
        right = left if is_self_join else np.flatnonzero(is_right)
        is_cross_component = (np.less if is_self_join else np.not_equal)(
            components[left, None], components[right]
        )
        i, j = np.nonzero(
            is_cross_component
            & minhash.share_a_band(signatures[left], signatures[right])
        )
        pairs = minhash.survivors(signatures, np.column_stack([left[i], right[j]]))
        edges = tile["doc_id"].to_numpy()[
            _verify_candidate_pairs(pairs, tile["text"], components, minhash)
        ]
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    tiles = seats.join(candidates, "doc_id").groupBy("pivot", "low", "high")
    return tiles.applyInArrow(compare_tile, "src bigint, dst bigint")


def _verify_candidate_pairs(
    pairs: np.ndarray,
    texts: pa.ChunkedArray,
    components: np.ndarray,
    minhash: MinHashConfig,
) -> np.ndarray:
    """Return the `pairs` (sorted by left row) that match on their full shingle sets and merge two `components`."""
    if not len(pairs):
        return pairs
    rows = np.unique(pairs)
    shingle_sets = [minhash.shingles(text) for text in to_utf8_bytes(texts.take(rows))]
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    ends = np.cumsum([len(shingles) for shingles in shingle_sets])
    shingle_ids = dict(
        zip(rows.tolist(), np.split(encoded.indices.to_numpy(), ends[:-1]))
    )

    edges = [pairs[:0]]
    src_mask = np.zeros(len(encoded.dictionary), bool)
    for src_pairs in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
        src = int(src_pairs[0, 0])
        src_pairs = src_pairs[components[src_pairs[:, 1]] != components[src]]
        dst_sets = [shingle_ids[row] for row in src_pairs[:, 1].tolist()]
        src_mask[shingle_ids[src]] = True
        intersection_sizes = np.array(
            [np.count_nonzero(src_mask.take(ids)) for ids in dst_sets]
        )
        src_mask[shingle_ids[src]] = False
        src_pairs = src_pairs[
            minhash.is_link(
                intersection_sizes,
                len(shingle_ids[src]) + np.array([len(ids) for ids in dst_sets]),
            )
        ]
        matched_components, first_indices = np.unique(
            components[src_pairs[:, 1]], return_index=True
        )
        edges.append(src_pairs[first_indices])
        components[(components[:, None] == matched_components).any(axis=1)] = (
            components[src]
        )
    return np.concatenate(edges)
