"""Align two tokenizations of the same texts, so that labels, losses or logits can be projected from one to the other.

Token boundaries shared by tokenizers A and B split a text into *groups*, each of which covers the same bytes on both
sides. A *link* is a pair of tokens whose byte ranges overlap. Counting links over a corpus shows which token of B
usually corresponds to a token of A.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewise.llm.corpus import rebatch_by_text_bytes, select_texts
from placewise.llm.tokenizer_pairs import TokenizerPair
from placewise.llm.words import (
    sizes_to_offsets,
    count_pairs,
    concat_segments,
    offsets_to_segment_ids,
)
from placewise.plans.checkpoints import checkpoint

# At 16 bytes per pair, this caps the broadcast at 32 MB.
MAX_BROADCAST_PAIRS = 2_000_000


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's `doc_id`, token ids (`a_ids`, `b_ids`) and token counts per group (`a_sizes`, `b_sizes`).

    Both sides encode the full text with a leading space. A text that is null or empty, or that does not round-trip
    through both tokenizers, yields empty arrays. Every row produces a result, including duplicates and rows without an
    id. Only `doc_id` and `text` are read, and empty input returns no rows. Executors do not need the vocabulary files.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)
    array_columns = ["a_ids", "b_ids", "a_sizes", "b_sizes"]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            ids = tokenizers_bc.value.encode(batch["text"])
            sizes = _compute_group_sizes(ids, tokenizers_bc.value.token_bytes)
            yield pa.record_batch(
                [batch["doc_id"], *ids, *sizes], names=["doc_id", *array_columns]
            )

    return select_texts(docs).mapInArrow(
        align_batches,
        ", ".join(["doc_id bigint", *(f"{name} array<int>" for name in array_columns)]),
    )


def explode_group_spans(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per group: `doc_id`, zero-based `group`, `start`, `end`, `spelling`, `a_ids` and `b_ids`.

    Offsets are in bytes and include the leading space. `spelling` is binary because both tokenizers may split a
    multi-byte character at the same byte. Rows without tokens produce no groups, duplicate rows produce duplicate
    groups, and only the output columns of `align_tokens` are read.
    """
    token_bytes = tokenizers.token_bytes
    a_vocab = tokenizers.spellings[0]
    schema = StructType.fromDDL(
        "doc_id bigint, group bigint, start bigint, end bigint, spelling binary, a_ids array<int>, b_ids array<int>"
    )

    def explode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                pa.ListArray.from_arrays(
                    sizes_to_offsets(batch[f"{side}_sizes"].flatten()),
                    batch[f"{side}_ids"].flatten(),
                )
                for side in "ab"
            ]
            (tokens, token_ends), group_offsets = _flatten_tokens_with_offsets(
                ids[0], token_bytes[0]
            ), _row_offsets(ids[0])
            row_offsets = _row_offsets(batch["a_sizes"])
            byte_offsets = token_ends[group_offsets]
            rows = offsets_to_segment_ids(row_offsets)
            first_groups = row_offsets[rows]
            group_bytes = concat_segments(a_vocab.take(tokens), group_offsets).cast(
                pa.binary()
            )
            position_columns = (
                np.arange(len(rows)) - first_groups,
                byte_offsets[:-1] - byte_offsets[first_groups],
                byte_offsets[1:] - byte_offsets[first_groups],
            )
            yield pa.record_batch(
                [batch["doc_id"].take(rows), *position_columns, group_bytes, *ids],
                names=schema.names,
            )

    return aligned.select("doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes").mapInArrow(
        explode_groups, schema
    )


def project_token_values(
    values: Column, tokenizers: TokenizerPair, additive: bool = False
) -> Column:
    """Project an aligned row's `values`, one per token of A, onto the tokens of B.

    By default each token of B gets the mean over its bytes, which suits masks and weights. An `additive` value, such as
    a loss or log probability, is instead split evenly across its bytes, preserving each group's total. A null or NaN
    makes the overlapping tokens null. The whole result is null if `values` is null or differs in length from `a_ids`.
    """
    token_bytes = tokenizers.token_bytes

    @F.arrow_udf("array<double>")
    def project_values(
        a_ids: pa.Array, b_ids: pa.Array, a_values: pa.Array
    ) -> pa.Array:
        (_, a_ends), (_, b_ends) = map(
            _flatten_tokens_with_offsets, (a_ids, b_ids), token_bytes
        )
        link_ends = np.union1d(a_ends, b_ends)
        a_indices, b_indices = (
            ends[1:].searchsorted(link_ends[1:]) for ends in (a_ends, b_ends)
        )
        per_byte = a_values.flatten().to_numpy(zero_copy_only=False) / (
            np.diff(a_ends) if additive else 1
        )
        totals = np.bincount(
            b_indices, per_byte[a_indices] * np.diff(link_ends), len(b_ends) - 1
        )
        b_values = pa.array(
            totals / (1 if additive else np.diff(b_ends)), from_pandas=True
        )
        return pa.ListArray.from_arrays(_row_offsets(b_ids), b_values)

    lengths_match = F.array_size(values) == F.array_size("a_ids")
    # Spark evaluates a Python UDF on every row, even where a condition discards the result.
    safe_values = F.when(lengths_match, values.cast("array<double>")).otherwise(
        F.array_repeat(F.lit(0.0), F.array_size("a_ids"))
    )
    return F.when(lengths_match, project_values("a_ids", "b_ids", safe_values))


def count_token_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the `documents` that link each (`a_id`, `b_id`) pair, flagging the top pair per `a_id` as `is_best`.

    Every row of `aligned` counts as a document, including duplicates. Pairs tied for the highest count are all flagged.
    """
    token_bytes = tokenizers.token_bytes

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distinct_row_pairs, _ = count_pairs(*_links(batch.columns, token_bytes))
            pairs, doc_counts = np.unique(distinct_row_pairs, return_counts=True)
            a_ids, b_ids = np.array(np.divmod(pairs, len(token_bytes[1])), np.int32)
            yield pa.record_batch(
                {"a_id": a_ids, "b_id": b_ids, "documents": doc_counts}
            )

    partial_counts = aligned.select("a_ids", "b_ids").mapInArrow(
        count_batch_links, "a_id int, b_id int, documents bigint"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by B's vocabulary size, however frequent the token is.
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def add_link_support(
    aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Add each row's link count (`n_links`), best-link count (`n_best`) and summed document counts (`count_sum`).

    `counts` is the output of `count_token_links` for this corpus or another; missing pairs count as 0. Rows without
    tokens get zeros. Existing columns with these three names are replaced, and all others are preserved.

    The most frequent pairs, up to `MAX_BROADCAST_PAIRS`, are broadcast for a map-side lookup. The remaining links go
    through a shuffle join, which hot pairs therefore cannot skew.
    """
    token_bytes = tokenizers.token_bytes
    metric_columns = ["n_links", "n_best", "count_sum"]
    counts = checkpoint(
        counts.selectExpr(
            f"a_id * {len(token_bytes[1])}L + b_id AS pair", "documents", "is_best"
        )
    )
    broadcast_threshold = _broadcast_count_threshold(counts)
    frequent = counts.where(F.col("documents") >= broadcast_threshold).selectExpr(
        "pair", "2 * documents + int(is_best)"
    )
    lookup_table = [
        np.append(column.to_numpy(), 2**62)
        for column in frequent.toArrow().sort_by("pair").columns
    ]
    lookup_table_bc = aligned.sparkSession.sparkContext.broadcast(lookup_table)

    @F.arrow_udf(
        "n_links bigint, n_best bigint, count_sum bigint, rare array<struct<pair bigint, links bigint>>"
    )
    def look_up_links(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        frequent_pairs, packed_counts = lookup_table_bc.value
        pairs, rows, link_counts = count_pairs(
            *_links((a_ids, b_ids), token_bytes)[::-1]
        )
        indices = frequent_pairs.searchsorted(pairs)
        is_frequent = frequent_pairs[indices] == pairs
        doc_counts, is_best = np.divmod(packed_counts[indices] * is_frequent, 2)
        totals = np.zeros((len(metric_columns), len(a_ids)), np.int64)
        for total, increments in zip(
            totals, (link_counts, link_counts * is_best, link_counts * doc_counts)
        ):
            np.add.at(total, rows, increments)
        rare_indices = np.flatnonzero(~is_frequent)[np.argsort(rows[~is_frequent])]
        rare_links = pa.StructArray.from_arrays(
            [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
        )
        rare_by_row = pa.ListArray.from_arrays(
            rows[rare_indices].searchsorted(np.arange(len(a_ids) + 1)), rare_links
        )
        return pa.StructArray.from_arrays(
            [*totals, rare_by_row], [*metric_columns, "rare"]
        )

    join_key = F.struct("doc_id", F.xxhash64("a_ids")).alias("key")
    rows = aligned.drop(*metric_columns).select(
        F.struct("*").alias("row"),
        join_key,
        look_up_links("a_ids", "b_ids").alias("found"),
    )
    rows = rows.select("row", "key", "found.*")
    if broadcast_threshold:
        rare = (
            rows.where("size(rare) > 0").select("key", "rare").dropDuplicates(["key"])
        )
        rare = rare.select("key", F.inline("rare"))
        sums = F.expr("sum(links * int(is_best)) AS rare_best"), F.expr(
            "sum(links * documents) AS rare_sum"
        )
        rows = rows.join(
            rare.join(counts, "pair").groupBy("key").agg(*sums), "key", "left"
        ).withColumns(
            {
                "n_best": F.expr("n_best + ifnull(rare_best, 0)"),
                "count_sum": F.expr("count_sum + ifnull(rare_sum, 0)"),
            }
        )
    return rows.select("row.*", *metric_columns)


def groups_digest() -> Column:
    """Return the hex SHA-256 of an aligned row's groups serialized as `a1,a2|b1;a3|b2,b3`; empty if it has none."""

    @F.arrow_udf("string")
    def digest(
        a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
    ) -> pa.Array:
        ids = np.concatenate([a_ids.flatten(), b_ids.flatten()])
        sizes = np.column_stack([a_sizes.flatten(), b_sizes.flatten()]).ravel()
        is_a_token = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        distinct_ids = np.flatnonzero(np.bincount(ids))
        token_strings = pa.array(
            [
                f"{token}{delimiter}"
                for token in distinct_ids.tolist()
                for delimiter in ",|;"
            ],
            pa.large_string(),
        )
        base_indices = np.zeros(ids.max(initial=0) + 1, np.int32)
        base_indices[distinct_ids] = 3 * np.arange(len(distinct_ids))

        string_indices = np.empty(len(ids), np.int32)
        string_indices[is_a_token], string_indices[~is_a_token] = np.split(
            base_indices[ids], [len(a_ids.flatten())]
        )
        string_indices[np.cumsum(sizes) - 1] += 1 + np.arange(len(sizes)) % 2
        serialized_rows = concat_segments(
            token_strings.take(string_indices),
            _row_offsets(a_ids) + _row_offsets(b_ids),
        ).to_pylist()
        return pa.array(
            [
                hashlib.sha256(text[:-1]).hexdigest() if text else ""
                for text in serialized_rows
            ],
            pa.string(),
        )

    return digest("a_ids", "b_ids", "a_sizes", "b_sizes")


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return the indices in `a_ends` whose offset is also in `b_ends`, given the indices of the `text_boundaries`.

    Uses divide and conquer: each interval is split at a shared boundary near its midpoint, and one with none is a group.
    All intervals at the same depth are split together, so the recursion becomes a loop of logarithmically many steps.
    """
    is_boundary = np.zeros(len(a_ends), bool)
    is_boundary[text_boundaries] = True
    starts, stops = text_boundaries[:-1], text_boundaries[1:]
    while (is_splittable := stops - starts > 1).any():
        starts, stops = starts[is_splittable], stops[is_splittable]
        splits = _find_boundaries_near_midpoints(a_ends, b_ends, starts, stops)
        starts, splits, stops = (
            indices[splits > 0] for indices in (starts, splits, stops)
        )
        is_boundary[splits] = True
        starts, stops = (
            np.column_stack([starts, splits]).ravel(),
            np.column_stack([splits, stops]).ravel(),
        )
    return np.flatnonzero(is_boundary)


def _find_boundaries_near_midpoints(
    a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the shared boundary nearest each midpoint, or 0, probing `a_ends` outward and binary-searching `b_ends`."""
    splits, pending, n_probed = (
        np.zeros(len(starts), np.int64),
        np.arange(len(starts)),
        0,
    )
    while len(pending):
        steps = np.arange(n_probed, 2 * n_probed + 1)[:, None]
        probes = np.clip(
            (starts + stops) // 2 + np.where(steps % 2, steps + 1, -steps) // 2,
            starts + 1,
            stops - 1,
        )
        offsets = a_ends[probes]
        is_shared = b_ends[b_ends.searchsorted(offsets)] == offsets
        found, n_probed = is_shared.any(axis=0), 2 * n_probed + 1
        splits[pending] = (
            found * probes[is_shared.argmax(axis=0), np.arange(len(pending))]
        )
        pending, starts, stops = (
            indices[~found & (stops - starts - 1 > n_probed)]
            for indices in (pending, starts, stops)
        )
    return splits


def _compute_group_sizes(
    ids: Sequence[pa.ListArray], token_bytes: Sequence[np.ndarray]
) -> list[pa.ListArray]:
    (_, a_ends), (_, b_ends) = map(_flatten_tokens_with_offsets, ids, token_bytes)
    a_boundaries = find_shared_boundaries(a_ends, b_ends, _row_offsets(ids[0]))
    row_offsets = a_boundaries.searchsorted(_row_offsets(ids[0]))
    b_boundaries = b_ends.searchsorted(a_ends[a_boundaries])
    return [
        pa.ListArray.from_arrays(row_offsets, np.diff(boundaries).astype(np.int32))
        for boundaries in (a_boundaries, b_boundaries)
    ]


def _links(
    ids: Sequence[pa.ListArray], token_bytes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's row index and its two ids packed into one integer. There is one link per distinct end offset."""
    (a_ids, a_ends), (b_ids, b_ends) = map(
        _flatten_tokens_with_offsets, ids, token_bytes
    )
    a_index_at_b_end = a_ends[1:].searchsorted(b_ends[1:])
    is_b_only_end = a_ends[1:][a_index_at_b_end] != b_ends[1:]
    a_indices = np.concatenate([np.arange(len(a_ids)), a_index_at_b_end[is_b_only_end]])
    b_indices = np.concatenate(
        [b_ends[1:].searchsorted(a_ends[1:]), np.flatnonzero(is_b_only_end)]
    )
    return (
        offsets_to_segment_ids(_row_offsets(ids[0]))[a_indices],
        a_ids[a_indices].astype(np.int64) * len(token_bytes[1]) + b_ids[b_indices],
    )


def _flatten_tokens_with_offsets(
    ids: pa.ListArray, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and their cumulative byte offsets across all rows, starting with 0."""
    tokens = ids.flatten().to_numpy()
    return tokens, sizes_to_offsets(token_bytes[tokens])


def _row_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().to_numpy())


def _broadcast_count_threshold(counts: DataFrame) -> int:
    """Return the lowest power-of-two document count at or above which pairs fit in the broadcast, or 0 if all fit."""
    histogram = counts.groupBy(F.length(F.bin("documents"))).count()
    n_pairs = 0
    for bit_length, bucket_size in sorted(histogram.collect(), reverse=True):
        if (n_pairs := n_pairs + bucket_size) > MAX_BROADCAST_PAIRS:
            return 2**bit_length
    return 0
