"""Binary fuse filter: a static set of 64-bit keys in about 9 bits per key (Graf and Lemire, 2022)."""

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

from placewise.llm.hashing import splitmix64, generate_odd_multipliers


@dataclass(frozen=True)
class FuseFilter:
    """Approximate membership filter with no false negatives and a false positive rate of 1/256.

    Each key maps to one cell in each of three consecutive segments, and those cells XOR to its fingerprint.
    """

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `int64` keys. Duplicates are allowed."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in itertools.count():
            num_segments = max(math.ceil(capacity / segment_length), 3) + seed // 4
            empty_filter = cls(
                seed, segment_length, bytes(num_segments * segment_length)
            )
            positions, fingerprints = empty_filter._hashed(keys)
            if (peel_rounds := _peel(positions, len(empty_filter.cells))) is not None:
                cells = np.zeros(len(empty_filter.cells), np.uint8)
                for peeled, assigned_cells in reversed(peel_rounds):
                    cells[assigned_cells] = fingerprints[
                        peeled
                    ] ^ np.bitwise_xor.reduce(cells[positions[:, peeled]])
                return replace(empty_filter, cells=cells.tobytes())

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        positions, fingerprints = self._hashed(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[positions])
            == fingerprints
        )

    def _hashed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell positions, with shape `(3, len(keys))`, and their fingerprints."""
        segment_hash = splitmix64(
            keys.view(np.uint64) ^ generate_odd_multipliers(1, self.seed)
        )
        cell_hash = splitmix64(segment_hash)
        hash_index = np.arange(3, dtype=np.uint64)[:, None]
        segment = (
            segment_hash % (len(self.cells) // self.segment_length - 2) + hash_index
        )
        positions = (
            segment * self.segment_length
            + (cell_hash >> 18 * hash_index) % self.segment_length
        )
        return positions.astype(np.int64), (cell_hash >> 56).astype(np.uint8)


def _peel(
    positions: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys from singleton cells and return each round's key indices and cells, or None if peeling fails."""
    key_counts = np.bincount(positions.ravel(), minlength=num_cells)
    # Once a cell has only one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_cells, np.int64)
    np.add.at(index_sums, positions.ravel(), np.tile(np.arange(positions.shape[1]), 3))
    rounds = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            index_sums[singleton_cells], return_index=True
        )
        rounds.append((peeled, singleton_cells[first_indices]))
        affected_cells = positions[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return None if key_counts.any() else rounds
