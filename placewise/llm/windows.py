"""Fixed-size sliding windows of words, each identified by the index of its first word.

A set of windows is encoded as *runs*: a flat, ascending list of each run's start (inclusive) and end (exclusive).
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from placewise.llm.hashing import generate_odd_multipliers


def compute_digests_and_minimizers(
    words: Sequence[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the digest of every `size`-word window and its *minimizer*: the smallest half-window digest inside it.

    Equal windows have equal minimizers, and about `size / 4` consecutive windows share the same one.
    """
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    weights = generate_odd_multipliers(size, seed=0)
    digests, half_digests = (
        np.correlate(hashes, weights[:length]).view(np.int64)
        for length in (size, size // 2)
    )
    return digests, sliding_window_view(half_digests, len(digests)).min(axis=0)


def iter_pairs(boundaries: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive, non-overlapping pairs of `boundaries`."""
    return zip(boundaries[::2], boundaries[1::2])


def expand_runs(runs: Sequence[int]) -> np.ndarray:
    """Expand one or more runs into ascending window indices."""
    return np.concatenate([np.arange(start, end) for start, end in iter_pairs(runs)])


def subtract_masked_windows(runs: Sequence[int], masks: dict[int, int]) -> np.ndarray:
    """Return the runs left after removing the windows in `masks`, where bit b of key k represents window 64 * k + b."""
    bitmap = np.zeros(runs[-1] // 64 + 1, "<i8")
    is_retained = np.zeros(runs[-1], bool)
    bitmap[list(masks)], is_retained[expand_runs(runs)] = list(masks.values()), True
    is_retained &= (
        np.unpackbits(bitmap.view(np.uint8), count=len(is_retained), bitorder="little")
        == 0
    )
    return np.flatnonzero(np.diff(is_retained, prepend=False, append=False)).astype(
        np.int32
    )


def merge_windows_into_passages(
    windows: np.ndarray, size: int
) -> list[tuple[int, int]]:
    """Merge sorted `windows` that overlap or are adjacent into passages, returned as half-open word ranges."""
    groups = np.split(windows, np.flatnonzero(np.diff(windows) > size) + 1)
    return [(int(group[0]), int(group[-1]) + size) for group in groups if len(group)]
