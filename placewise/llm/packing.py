"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

The algorithm depends only on lengths, so pieces of equal length are interchangeable. Spark computes a length
histogram, the driver runs the algorithm on those counts (at most `capacity` of them), and Spark joins the pieces
to the resulting placements. This produces one global packing and avoids leftover space in every partition.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import row_as_struct
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import with_size_bound, lookup
from placewise.plans.ordering import add_row_number

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, per_sequence bigint, at bigint"


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within a sequence of at most `capacity` token ids.

    `pieces` must have `doc_id`, `piece` and `length`; its columns are preserved. Sequences are numbered from 0 and
    filled contiguously from offset 0. Pieces of equal length are placed in order of `doc_id` and `piece`, and
    duplicate rows are placed separately. Pieces whose length is null or below 1 are not placed and get nulls.
    A piece longer than `capacity` raises `ValueError`, so split long texts with `tokenize_into_pieces` first.
    Existing `sequence_id` and `offset` columns are overwritten, and empty input returns no rows.
    """
    columns = [
        "doc_id",
        "piece",
        F.col("length").cast("bigint"),
        row_as_struct(pieces, ["sequence_id", "offset"]),
    ]
    ranked, num_pieces = add_row_number(
        checkpoint(pieces.select(*columns)), "rank", ["length", "doc_id", "piece"]
    )
    histogram = (
        ranked.groupBy(F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1)))
        .count()
        .collect()
    )
    counts = np.zeros(capacity + 2, np.int64)
    for length, count in histogram:
        counts[length] = count
    if counts[-1]:
        raise ValueError(
            f"{counts[-1]} pieces are longer than a sequence of {capacity}."
        )

    # Bucket the range join by rank. With one bucket per placement, a piece joins about two placements on average.
    placements = list(_plan_placements(counts[:-1]))
    bucket_width = num_pieces // max(len(placements), 1) + 1
    buckets_sql = f"explode(sequence(first_rank DIV {bucket_width}, (first_rank + pieces - 1) DIV {bucket_width})) AS stripe"
    placements_df = with_size_bound(
        create_small_dataframe(
            pieces.sparkSession, placements, _PLACEMENT_SCHEMA
        ).selectExpr("*", buckets_sql),
        2 * len(placements),
        72,
    )
    relative_rank = "(rank - first_rank)"
    return (
        lookup(
            ranked.selectExpr("*", f"rank DIV {bucket_width} AS stripe"),
            placements_df,
            ["length", "stripe"],
            "left",
        )
        .filter(f"first_rank IS NULL OR {relative_rank} BETWEEN 0 AND pieces - 1")
        .selectExpr(
            "row.*",
            f"first_sequence + {relative_rank} DIV per_sequence AS sequence_id",
            f"at + {relative_rank} % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def pack_best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack `counts[length]` items of each positive length into bins of capacity `len(counts) - 1`.

    Yields each packing pattern (item counts by length) and the number of consecutive bins that use it.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    remaining[0] = 0
    while len(lengths := np.flatnonzero(remaining)):
        pattern, gap, index = Counter(), capacity, len(lengths)
        while index := np.searchsorted(lengths[:index], gap, "right"):
            index -= 1
            length = int(lengths[index])
            pattern[length] = min(gap // length, int(remaining[length]))
            gap -= pattern[length] * length
        greedy_pattern = pattern
        if gap and pattern.total() > 1:
            pattern = _swap_smallest(pattern, gap, remaining)
        # The pattern repeats only while the swapped-out item is also still available.
        swapped_out = greedy_pattern - pattern
        num_bins = min(
            (int(remaining[length]) - swapped_out[length]) // count
            for length, count in pattern.items()
        )
        remaining[list(pattern)] -= num_bins * np.array(list(pattern.values()))
        yield pattern, num_bins


def _swap_smallest(pattern: Counter, gap: int, remaining: np.ndarray) -> Counter:
    """Replace a bin's smallest item with the best-fitting pair of unpacked items, if the pair wastes less space."""
    smallest = min(pattern)
    available_space = smallest + gap
    unpacked = remaining.copy()
    unpacked[list(pattern)] -= list(pattern.values())
    lengths = np.flatnonzero(unpacked[:available_space])
    shorter = lengths[lengths <= available_space // 2]
    longer = lengths[np.searchsorted(lengths, available_space - shorter, "right") - 1]
    totals = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    if totals.max(initial=0) <= smallest:
        return pattern
    # Break ties by choosing the most balanced pair, which saves the smallest items for later gaps.
    best = np.flatnonzero(totals == totals.max())[-1]
    return (
        pattern - Counter([smallest]) + Counter([int(shorter[best]), int(longer[best])])
    )


def _plan_placements(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_SCHEMA` rows that map ranges of pieces, ranked by length, to sequence ranges and offsets."""
    next_rank = (np.cumsum(counts) - counts).tolist()
    first_sequence = 0
    for pattern, num_bins in pack_best_two_fit(counts):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], num_bins * count, first_sequence, count, offset
            next_rank[length] += num_bins * count
            offset += length * count
        first_sequence += num_bins
