"""Incremental exact deduplication of a corpus, one batch at a time.

Each batch's new texts are indexed in an immutable snapshot: ids bucketed by digest, and binary fuse filters over
the digests. Later batches are prefiltered so that only keys that pass the filters are joined to the buckets. Texts
are fetched and compared byte for byte only for rows that share a digest key with another row.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import select_texts_with_id
from placewise.llm.fuse_filter import FuseFilter
from placewise.llm.id_sets import IdSet, apply_dedup_decisions
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup, salted_join
from placewise.plans.parallel import get_core_count

KEYS_PER_TASK = 1_000_000
# Buckets and filters are keyed on the first 60 bits of the SHA-256. Expect collisions across billions of texts.
KEY_DIGITS = 15


@dataclass(frozen=True)
class Snapshot:
    """An index of the distinct texts in `documents`, which must not change after indexing.

    `buckets` has columns `key` and `doc_id`. `filters` has one row per shard, with keys assigned by `key % shards`.
    """

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, documents: DataFrame, decisions: DataFrame) -> "Snapshot":
        """Index the rows of `documents` that `deduplicate_batch` kept."""
        buckets = measure(
            decisions.filter("kept")
            .select(_key(F.col("text_sha256")), "doc_id")
            .distinct()
        )
        num_shards = max(
            math.ceil(buckets.rows / KEYS_PER_TASK),
            get_core_count(documents.sparkSession),
        )
        keys_by_shard = buckets.frame.select(
            "key", (F.col("key") % num_shards).alias("shard")
        ).groupBy("shard")
        filters = keys_by_shard.applyInArrow(
            _build_filter,
            "shard bigint, seed bigint, segment_length bigint, cells binary",
        )
        return cls(documents, buckets.frame, checkpoint(filters), num_shards)

    def save(self, path: str) -> None:
        """Write the index to a new directory. The documents are not copied."""
        self.buckets.write.parquet(f"{path}/buckets")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def load(cls, documents: DataFrame, path: str) -> "Snapshot":
        """Load the index of `documents` written by `save`."""
        read_parquet = documents.sparkSession.read.parquet
        filters = read_parquet(f"{path}/filters")
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        return cls(
            documents,
            read_parquet(f"{path}/buckets"),
            filters.drop("shards"),
            num_shards,
        )

    def screen(self, keys: Measured) -> DataFrame:
        """Return the distinct `keys` that pass the filters, with no false negatives and a 1/256 false positive rate."""
        num_partitions = self.shards * max(
            math.ceil(keys.rows / (self.shards * KEYS_PER_TASK)), 1
        )
        shard_partitions = F.sequence(
            "shard", F.lit(num_partitions - 1), F.lit(self.shards)
        )
        filters = self.filters.select(
            F.explode(shard_partitions).alias("lane"), "seed", "segment_length", "cells"
        )
        incoming = keys.frame.select(
            (F.col("key") % num_partitions).alias("lane"), "key"
        )
        return (
            incoming.groupBy("lane")
            .cogroup(filters.groupBy("lane"))
            .applyInArrow(_probe_filter, "key bigint")
        )


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `kept` and `text_sha256` for each row of `batch` with a non-null id.

    `keep_id` identifies the canonical row for the text: the matching snapshot row if there is one, otherwise the
    matching batch row with the largest id. Null texts are treated as empty strings.
    """
    texts = select_texts_with_id(batch)
    digests = checkpoint(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    doc_keys = digests.select("doc_id", _key(F.col("text_sha256")))
    key_counts = measure(doc_keys.groupBy("key").count())

    candidate_keys = key_counts.frame.filter("count > 1").select("key")
    snapshot_candidates = []
    for snapshot in snapshots:
        bucket_matches = checkpoint(
            snapshot.buckets.join(snapshot.screen(key_counts), "key", "left_semi")
        )
        candidate_keys = candidate_keys.union(bucket_matches.select("key"))
        stored_texts = IdSet(bucket_matches).keep(
            select_texts_with_id(snapshot.documents)
        )
        snapshot_candidates.append(
            stored_texts.withColumnRenamed("doc_id", "stored_id")
        )
    batch_candidates = checkpoint(
        IdSet(lookup(doc_keys, candidate_keys, ["key"], "left_semi")).keep(texts)
    )

    return lookup(
        digests,
        _confirm_duplicates(batch_candidates, snapshot_candidates),
        ["doc_id"],
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "keep_id IS NULL AS kept",
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Find exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Among identical texts, the row with the largest id is kept. Null texts are treated as empty strings. Every copy
    of a repeated row is returned with the same decision and counts towards `group_size`. Rows with a null id are
    excluded. The table is processed in `batches` id ranges, highest first; the batch count does not affect the result.
    Texts are compared in full regardless of length, no other columns are read, and empty input gives empty output.
    """
    decisions = _deduplicate_in_batches(docs, batches)
    group_sizes = (
        decisions.groupBy("keep_id")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    with_group_size = lookup(decisions, group_sizes, ["keep_id"], "left")
    return with_group_size.selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(group_size, 1) AS group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest id. Rows with a null id are retained."""
    return apply_dedup_decisions(docs, _deduplicate_in_batches(docs, batches))


def _deduplicate_in_batches(docs: DataFrame, batches: int) -> DataFrame:
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    texts = select_texts_with_id(docs)
    boundaries = (
        texts.agg(
            F.percentile_approx("doc_id", [n / batches for n in range(batches)])
        ).first()[0]
        or []
    )
    snapshots, decisions = [], []
    for boundary in reversed(boundaries[1:]):
        batch = texts.filter(F.col("doc_id") > boundary)
        texts = texts.filter(F.col("doc_id") <= boundary)
        decisions.append(deduplicate_batch(batch, snapshots))
        snapshots.append(Snapshot.of(batch, decisions[-1]))
    return reduce(DataFrame.union, decisions, deduplicate_batch(texts, snapshots))


def _confirm_duplicates(
    batch_candidates: DataFrame, snapshot_candidates: Sequence[DataFrame]
) -> DataFrame:
    """Return `doc_id` and `keep_id` for batch candidates whose text is byte-identical to a higher-priority row's."""
    all_candidates = batch_candidates.withColumn(
        "stored_id", F.lit(None).cast("bigint")
    )
    for stored_texts in snapshot_candidates:
        all_candidates = all_candidates.unionByName(
            stored_texts, allowMissingColumns=True
        )
    keep_id = F.coalesce(F.max("stored_id"), F.max("doc_id"))
    groups = checkpoint(
        all_candidates.groupBy("text").agg(
            keep_id.alias("keep_id"), F.count("doc_id").alias("rows")
        )
    )
    members = salted_join(batch_candidates, groups, ["text"], counts="rows")
    return members.filter("doc_id != keep_id").select("doc_id", "keep_id").distinct()


def _key(sha256: Column) -> Column:
    return (
        F.conv(F.substring(sha256, 1, KEY_DIGITS), 16, 10).cast("bigint").alias("key")
    )


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    keys = incoming.select(["key"])
    if not len(filters):
        return keys.slice(0, 0)
    fuse_filter = FuseFilter(**filters.drop_columns("lane").to_pylist()[0])
    return keys.filter(pa.array(fuse_filter.contains(keys["key"].to_numpy())))
