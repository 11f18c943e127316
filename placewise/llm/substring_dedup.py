"""Deduplicate long passages across a corpus using content-defined chunking.

1. Chunks are grouped by digest. A repeated passage cannot contain the context of a unique chunk, so duplicates lie in
   the *candidate runs* of shared chunks between two unique ones. Only texts with a long enough run are fetched.
2. Passages rarely start or end on a chunk boundary, so exact bounds are found with sliding windows of the minimum
   passage length. Adjacent windows with the same minimizer (`core`) are shuffled as one row, a *bundle*. Identical
   windows share a minimizer and so reach the same task, which emits bitmasks marking the first occurrences.
3. The words covered by the remaining windows of each candidate run are removed.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.chunking import Chunker, Chunks
from placewise.llm.corpus import (
    select_texts_with_id,
    rebatch_by_text_bytes,
    to_utf8_bytes,
    row_as_struct,
    materialize_as_parquet,
)
from placewise.llm.id_sets import IdSet, join_annotations
from placewise.llm.windows import (
    compute_digests_and_minimizers,
    iter_pairs,
    merge_windows_into_passages,
    subtract_masked_windows,
    expand_runs,
)
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.parallel import task_count

BUNDLES_PER_TASK = 50_000
# Skew threshold: a minimizer with more bundles than this is spread across tasks. Affects the plan, never the result.
BUNDLES_PER_CORE = 1_000

_WORD_RE = re.compile(r"\S+", re.ASCII)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CUT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    within_documents: bool = True,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Return every row of `docs`, removing from `text` any passage of at least `min_words` words seen earlier.

    Earlier means in a document with a smaller id or, if `within_documents`, also earlier in the same text.
    The added `removed_spans` column holds zero-based character ranges from `start` to `end` (exclusive). Each includes
    the whitespace after the passage, or before it if the passage ends the text.

    Texts without duplicates, null texts and rows without an id are unchanged. A fully duplicated text becomes empty.
    Rows that share an id are treated as copies of one text and are not deduplicated against each other. Texts are never
    truncated. An existing `removed_spans` column is replaced, and empty input returns no rows.
    """

    @F.arrow_udf(f"text string, spans {_SPANS_TYPE}")
    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), repeats.to_pylist())
        return pa.array(
            [
                (
                    _remove_repeated_spans(text, runs, min_words, within_documents)
                    if text
                    else {}
                )
                for text, runs in rows
            ],
            _CUT_RESULT_TYPE,
        )

    rows = docs.select("doc_id", row_as_struct(docs, ["removed_spans"]))
    rows = join_annotations(rows, find_repeated_windows(docs, min_words, chunker))
    affected_text = F.when(F.col("repeats").isNotNull(), F.col("row.text"))
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on the result.
    rows = rows.select(
        "row", remove_spans.asNondeterministic()(affected_text, "repeats").alias("cut")
    )
    rows = rows.withColumn(
        "row", F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    )
    return rows.selectExpr(
        "row.*", f"coalesce(cut.spans, CAST(array() AS {_SPANS_TYPE})) AS removed_spans"
    )


def find_repeated_windows(
    docs: DataFrame, size: int = 50, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return `doc_id` and `repeats`, the runs of `size`-word windows seen earlier, for documents that have any.

    Windows are ordered by `doc_id` and then by position in the text.
    """
    if size <= chunker.reach:
        raise ValueError(
            f"With this chunker only passages of over {chunker.reach} words are sure to hold a chunk."
        )
    texts = select_texts_with_id(docs)
    candidate_runs = checkpoint(_find_candidate_runs(texts, size, chunker))
    bundles = materialize_as_parquet(
        _build_window_bundles(
            IdSet(candidate_runs).keep(texts).join(candidate_runs, "doc_id"), size
        ),
        "bundles",
    )

    @F.arrow_udf("array<int>")
    def exclude_first_occurrences(runs: pa.Array, first_masks: pa.Array) -> pa.Array:
        rows = zip(runs.to_pylist(), first_masks.to_pylist())
        return pa.array(
            [
                subtract_masked_windows(doc_runs, dict(masks or ()))
                for doc_runs, masks in rows
            ],
            pa.list_(pa.int32()),
        )

    runs_with_masks = candidate_runs.join(
        _find_first_occurrences(bundles), "doc_id", "left"
    )
    repeats = exclude_first_occurrences.asNondeterministic()("runs", "firsts").alias(
        "repeats"
    )
    return runs_with_masks.select("doc_id", repeats).filter("size(repeats) > 0")


def _find_candidate_runs(texts: DataFrame, size: int, chunker: Chunker) -> DataFrame:
    """Return `doc_id` and the `runs` of windows that contain no unique chunk's context, for documents that have any."""
    # Pack a context's start and length into one integer for the shuffle. The end of a text acts as a one-word context.
    base = chunker.reach + 1
    column_names = ["doc_id", "is_end", "digest", "context"]

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            rows = zip(
                batch["doc_id"].to_pylist(),
                map(bytes.split, to_utf8_bytes(batch["text"])),
            )
            if eligible_docs := [
                (doc_id, len(words), chunker.chunks(words))
                for doc_id, words in rows
                if len(words) >= size
            ]:
                doc_ids, word_counts, chunks_per_doc = zip(*eligible_docs)
                chunks = Chunks(*map(np.concatenate, zip(*chunks_per_doc)))
                chunk_doc_ids = np.repeat(
                    doc_ids, [len(doc_chunks.digests) for doc_chunks in chunks_per_doc]
                )
                contexts = (
                    (chunks.context_starts + 1) * base
                    + chunks.context_ends
                    - chunks.context_starts
                )
                yield pa.record_batch(
                    [
                        chunk_doc_ids,
                        np.zeros(len(chunk_doc_ids), bool),
                        chunks.digests,
                        contexts,
                    ],
                    column_names,
                )
                yield pa.record_batch(
                    [
                        doc_ids,
                        [True] * len(doc_ids),
                        doc_ids,
                        (np.array(word_counts) + 1) * base + 1,
                    ],
                    column_names,
                )

    chunks = texts.mapInArrow(
        chunk_texts, "doc_id bigint, is_end boolean, digest bigint, context bigint"
    )
    aggregations = (
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("context").alias("context"),
    )
    unique_chunks = (
        chunks.groupBy("is_end", "digest")
        .agg(*aggregations)
        .filter("copies = 1 OR is_end")
    )
    run_start = F.lag(F.expr(f"context DIV {base}"), 1, 0).over(
        Window.partitionBy("doc_id").orderBy("context")
    )
    run_end = F.expr(f"context DIV {base} - 1 + context % {base} - {size}")
    runs = unique_chunks.select(
        "doc_id", F.array(run_start, run_end).cast("array<int>").alias("run")
    ).filter("run[0] < run[1]")
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("runs")
    )


def _build_window_bundles(texts: DataFrame, size: int) -> DataFrame:
    """Bundle the windows in `runs` as `doc_id`, `start`, `core` and `digests`, keeping each batch's first occurrences."""

    def bundle_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        run_windows = []
        for row, (text, runs) in enumerate(
            zip(to_utf8_bytes(batch["text"]), batch["runs"].to_pylist())
        ):
            words = text.split()
            for run_start, run_end in iter_pairs(runs):
                digests, minimizers = compute_digests_and_minimizers(
                    words[run_start : run_end + size - 1], size
                )
                run_windows.append(
                    (
                        np.full(len(minimizers), row),
                        run_start + np.arange(len(minimizers), dtype=np.int32),
                        minimizers,
                        digests,
                    )
                )
        *columns, digests = map(np.concatenate, zip(*run_windows))
        first_indices = np.sort(np.unique(digests, return_index=True)[1])
        rows, starts, minimizers = (column[first_indices] for column in columns)
        is_consecutive = (np.diff(rows, prepend=-1) == 0) & (
            np.diff(starts, prepend=0) == 1
        )
        bundle_offsets = np.flatnonzero(
            ~is_consecutive | (np.diff(minimizers, prepend=0) != 0)
        )
        digest_lists = pa.ListArray.from_arrays(
            np.append(bundle_offsets, len(rows)).astype(np.int32),
            digests[first_indices],
        )
        doc_ids = batch["doc_id"].take(rows[bundle_offsets])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts[bundle_offsets],
                "core": minimizers[bundle_offsets],
                "digests": digest_lists,
            }
        )

    schema = "doc_id bigint, start int, core bigint, digests array<bigint>"
    return texts.mapInArrow(
        lambda batches: (
            bundle_windows(batch.sort_by("doc_id"))
            for batch in rebatch_by_text_bytes(batches)
        ),
        schema,
    )


def _find_first_occurrences(bundles: DataFrame) -> DataFrame:
    """Return `doc_id` and `firsts`, the bitmasks of the document's windows that occur in no earlier text.

    Bundles of a hot minimizer are exploded without repartitioning, so identical windows are combined before the shuffle.
    """
    hot_keys = measure(
        bundles.groupBy("core")
        .count()
        .filter(F.col("count") > BUNDLES_PER_CORE)
        .select("core")
    )
    num_partitions = task_count(bundles.sparkSession, bundles.count(), BUNDLES_PER_TASK)
    masks = _first_masks(
        lookup(bundles, hot_keys, ["core"], "left_anti").repartition(
            num_partitions, "core"
        )
    )
    if hot_keys.rows:
        masks = masks.union(
            _first_masks(lookup(bundles, hot_keys, ["core"], "left_semi"))
        )
    merged = (
        masks.repartition("doc_id")
        .groupBy("doc_id", "key")
        .agg(F.bit_or("mask").alias("mask"))
    )
    return merged.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "mask"))).alias("firsts")
    )


def _first_masks(bundles: DataFrame) -> DataFrame:
    """Mark each digest's first window as a bit in `mask`. Needs no shuffle if `bundles` is partitioned by `core`."""
    windows = bundles.select(
        "core", "doc_id", "start", F.posexplode("digests").alias("step", "digest")
    )
    first_position = F.min("doc_id").alias("doc_id"), F.expr(
        "min_by(start + step, doc_id) AS start"
    )
    first_windows = (
        windows.groupBy("core", "digest")
        .agg(*first_position)
        .groupBy("core", "doc_id", F.expr("start DIV 64 AS key"))
    )
    return first_windows.agg(F.expr("bit_or(shiftleft(1L, start % 64)) AS mask")).drop(
        "core"
    )


def _remove_repeated_spans(
    text: str, repeats: list[int], size: int, within_documents: bool
) -> dict:
    """Remove the words of the repeated windows, returning the remaining `text` and the removed character `spans`."""
    word_spans, windows = [
        word.span() for word in _WORD_RE.finditer(text)
    ], expand_runs(repeats)
    windows = windows[windows + size <= len(word_spans)]
    if not within_documents:
        digests, _ = compute_digests_and_minimizers(text.encode().split(), size)
        windows = windows[~np.isin(digests[windows], np.delete(digests, windows))]
    spans = [
        (
            (word_spans[start][0], word_spans[end][0])
            if end < len(word_spans)
            else (word_spans[start - 1][1] if start else 0, len(text))
        )
        for start, end in merge_windows_into_passages(windows, size)
    ]
    return {
        "text": "".join(
            text[start:end] for start, end in iter_pairs([0, *chain(*spans), len(text)])
        ),
        "spans": spans,
    }
