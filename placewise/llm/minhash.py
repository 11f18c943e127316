"""Word shingling, MinHash signatures and similarity filters for document pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from placewise.llm.hashing import splitmix64, generate_odd_multipliers

HASH_BYTES = 2
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `percent`. A pair with similarity s shares no LSH band with probability `(1 - s**rows) ** bands`, which by default
    is 2e-6 at the threshold and 6e-13 at 85%. Candidate signatures are compared `batch` hashes at a time, and a pair
    is pruned once its posterior probability of meeting the threshold falls below `miss_probability` (Satuluri and
    Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012).
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-7

    def __post_init__(self):
        sizes = (self.shingle_words, self.bands, self.rows, self.batch)
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_probability < 1
            and min(sizes) >= 1
        ):
            raise ValueError(f"Not a usable setting: {self}")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text shorter than one shingle is hashed as a whole.

        Only ASCII letters are lowercased, and words are split on ASCII whitespace.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        shingles = np.sort(
            splitmix64(np.correlate(hashes, self._word_weights[: len(words)]))
        )
        return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature: the low 16 bits of the minimum under each of `bands * rows` permutations."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + SHINGLE_BATCH_SIZE, None] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(np.uint16).tobytes()

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking which pairs of `left` and `right` signatures share an LSH band."""
        band_keys = [
            side.reshape(len(side), self.bands, self.rows) @ self._row_weights
            for side in (left, right)
        ]
        return (band_keys[0][:, None] == band_keys[1]).any(axis=2)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the `pairs` of row indices that pass Bayesian pruning after every batch of signature hashes."""
        matches = np.zeros(len(pairs), np.int64)
        for start, min_matches in self.matches_needed.items():
            hashes = signatures[:, start : start + self.batch]
            matches += (hashes[pairs[:, 0]] == hashes[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def is_link(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs of sets meet the Jaccard threshold, given their intersection and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            total_sizes - intersection_sizes
        )

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Map each batch's start offset to the minimum cumulative matches needed by its end to avoid pruning.

        With a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1), whose mass
        above s is the probability of at most m successes in n + 1 trials with success probability s.
        """
        s = self.percent / 100
        num_hashes = self.bands * self.rows
        min_matches = {}
        for start in range(0, num_hashes, self.batch):
            n = min(start + self.batch, num_hashes)
            cdf = accumulate(
                math.comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m) for m in range(n)
            )
            min_matches[start] = sum(
                probability < self.miss_probability for probability in cdf
            )
        return min_matches

    @cached_property
    def _word_weights(self) -> np.ndarray:
        return generate_odd_multipliers(self.shingle_words, seed=1)

    @cached_property
    def _row_weights(self) -> np.ndarray:
        return generate_odd_multipliers(self.rows, seed=2)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return generate_odd_multipliers(self.bands * self.rows, seed=3).astype(
            np.uint32
        )
