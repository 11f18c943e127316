"""Vectorized NumPy hash functions that are deterministic across processes."""

from collections.abc import Iterator

import numpy as np

# 2**64 and 2**32 divided by the golden ratio, rounded to odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer of unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate `count` pseudorandom odd 64-bit multipliers."""
    return splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a `uint32` array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_ngram_buckets(
    code_points: np.ndarray, max_n: int, num_bits: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `max_n`, yield the hash buckets of all n-grams, indexed by start position."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_n):
        prefix_hashes = hashes[:-1]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> np.uint32(15))) + code_points[offset:]
        ) * GOLDEN_RATIO_32
        yield hashes >> np.uint32(32 - num_bits)
