"""Word-level content-defined chunking: a passage gets the same chunk boundaries wherever it appears."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from placewise.llm.hashing import splitmix64

GEAR_WINDOW_BYTES = 16
_GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)


class Chunks(NamedTuple):
    """A text's chunks as parallel arrays: start and exclusive end word offsets, digests, and context offsets.

    A chunk's *context* is the span of words that determines its boundaries: any text containing that span also contains
    the chunk. If a boundary depends on the start or end of the text, the context extends one word past that edge.
    """

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits text after each word whose gear hash is the minimum of a sliding window of `window` words.

    Splitting at minima, rather than at hashes that match a bit pattern, caps a chunk at `window` words without
    making a boundary depend on the previous one, so an insertion only shifts nearby boundaries. A chunk shorter than
    `min_words` is extended with the following words so that common phrases are not flagged as duplicates. Words are
    delimited by any run of ASCII whitespace.
    """

    window: int = 14
    min_words: int = 8

    @property
    def reach(self) -> int:
        """The maximum number of words, across both ends of a repeated passage, not covered by its complete chunks."""
        return (self.window + GEAR_WINDOW_BYTES // 2) + (
            self.window + self.min_words - 2
        )

    def chunks(self, words: list[bytes]) -> Chunks:
        """Split a text's words into chunks. A text with fewer than `window` words produces no chunks."""
        if len(words) < max(self.window, self.min_words):
            return Chunks(*np.empty((len(Chunks._fields), 0), np.int64))
        text_bytes = b" ".join([b"", *words, b""])
        data = np.frombuffer(text_bytes, np.uint8)
        space_offsets = np.flatnonzero(data == ord(" "))
        argmins = sliding_window_view(
            compute_gear_hashes(data)[space_offsets[1:] - 1], self.window
        ).argmin(axis=1)
        window_boundaries = argmins + np.arange(1, len(argmins) + 1)
        is_boundary = np.zeros(len(space_offsets), bool)
        is_boundary[window_boundaries] = is_boundary[0] = is_boundary[-1] = True
        boundaries = np.flatnonzero(is_boundary)

        starts = boundaries[boundaries <= len(words) - self.min_words]
        ends = np.maximum(boundaries[1 : len(starts) + 1], starts + self.min_words)
        digests = [
            xxh3_64_intdigest(text_bytes[lo:hi])
            for lo, hi in zip(
                space_offsets[starts].tolist(), space_offsets[ends].tolist()
            )
        ]

        # Window boundaries are non-decreasing, so a chunk is determined by the last window that selected its start
        # and by the window after it.
        last_window = window_boundaries.searchsorted(starts, "right") - 1
        context_bounds = space_offsets.searchsorted(
            space_offsets[last_window + 1] - GEAR_WINDOW_BYTES, "right"
        ) - 1, np.maximum(last_window + 1 + self.window, ends)
        return Chunks(
            starts, ends, np.array(digests, np.uint64).view(np.int64), *context_bounds
        )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `h = (h << 1) + GEAR[byte]` at every byte. Each hash depends only on the last 16 bytes.

    Each pass doubles the number of bytes covered, which replaces a per-byte loop with four vectorized steps.
    """
    hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes
