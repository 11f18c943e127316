"""Feature extraction for the quality classifier: hashed words, structural statistics and metadata."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from placewise.llm.factorization import SparseRows
from placewise.llm.hashing import splitmix64
from placewise.llm.words import Words, make_byte_mask, count_pairs, to_byte_buffer

FEATURE_FIELDS = ("words", "structure", "metadata")
WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**10
# Each statistic in [0, 1] is linearly interpolated between its two nearest knots, so its effect can be nonlinear.
NUM_KNOTS = 9
NUM_STATISTICS = 13

_SPACES, _SYMBOLS = (
    make_byte_mask(chars.encode()) for chars in (string.whitespace, string.punctuation)
)
_CAPITALS, _DIGITS = (
    make_byte_mask(chars.encode()) for chars in (string.ascii_uppercase, string.digits)
)
_SENTENCE_ENDS = make_byte_mask(b'.!?"')
_IN_LINE = ~make_byte_mask(b"\r\n")


def feature_count(n_metadata: int) -> int:
    """Return the size of the feature space for `n_metadata` metadata columns."""
    return WORD_BUCKETS + NUM_STATISTICS * NUM_KNOTS + n_metadata * METADATA_BUCKETS


def feature_field_indices(n_metadata: int) -> np.ndarray:
    """Return the index into `FEATURE_FIELDS` for each feature."""
    return np.repeat(
        range(len(FEATURE_FIELDS)),
        [WORD_BUCKETS, NUM_STATISTICS * NUM_KNOTS, n_metadata * METADATA_BUCKETS],
    )


def extract_features(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseRows:
    """Extract sparse features from each full text and its row of `metadata_hashes`. Null text is treated as empty.

    Words are runs of letters and digits, or runs of symbols. A hash bucket's value is the square root of its
    relative frequency in the text, which normalizes for text length.
    """
    lowercased = pc.ascii_lower(texts)
    all_rows = np.arange(len(texts))
    words = Words.runs(lowercased, ~(_SPACES | _SYMBOLS))
    symbols = Words.runs(lowercased, _SYMBOLS)
    word_hashes = _hash_words(words)
    rows = np.concatenate([words.rows, symbols.rows])
    buckets = (
        np.concatenate([word_hashes, _hash_words(symbols)]) % WORD_BUCKETS
    ).astype(np.int64)
    totals = np.bincount(rows, minlength=len(texts))
    rows, buckets, counts = count_pairs(rows, buckets)
    entries = [(rows, buckets, np.sqrt(counts / totals[rows]))]

    offset = WORD_BUCKETS
    for statistic in _compute_structure_stats(texts, words, word_hashes):
        position = np.clip(statistic, 0, 1) * (NUM_KNOTS - 1)
        knot = np.minimum(position.astype(np.int64), NUM_KNOTS - 2)
        entries += [
            (all_rows, offset + knot, knot + 1 - position),
            (all_rows, offset + knot + 1, position - knot),
        ]
        offset += NUM_KNOTS
    for hashes in metadata_hashes.T:
        entries.append(
            (all_rows, offset + hashes % METADATA_BUCKETS, np.ones(len(texts)))
        )
        offset += METADATA_BUCKETS

    rows, features, values = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        rows[order].searchsorted(np.arange(len(texts) + 1)),
        features[order],
        values[order],
    )


def _hash_words(words: Words) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.spellings()), np.uint64, len(words.distinct)
    )[words.numbers]


def _compute_structure_stats(
    texts: pa.Array, words: Words, word_hashes: np.ndarray
) -> list[np.ndarray]:
    """The `STATISTICS` of each text, scaled so that they mostly fall between 0 and 1."""
    (data, offsets), lines = to_byte_buffer(texts), Words.runs(texts, _IN_LINE)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    n_bytes, n_words, n_lines = np.maximum(
        [np.diff(offsets), sum_per_text(words.rows), sum_per_text(lines.rows)], 1
    )

    def byte_fraction(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(byte_mask[data]).searchsorted(offsets)) / n_bytes

    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.numbers]
    word_rows, _, word_counts = count_pairs(words.rows, words.numbers)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, word_rows, word_counts - 1)
    in_same_text = words.rows[:-2] == words.rows[2:]
    trigram_hashes = splitmix64(
        splitmix64(word_hashes[:-2]) + word_hashes[1:-1]
    ) + word_hashes[2:] >> np.uint64(24)
    trigram_rows, _, trigram_counts = count_pairs(
        words.rows[2:][in_same_text], trigram_hashes[in_same_text].astype(np.int64)
    )
    line_data, line_offsets = to_byte_buffer(lines.distinct)
    line_rows, line_ids, line_counts = count_pairs(lines.rows, lines.numbers)
    return [
        np.log2(n_bytes) / 20,
        *(
            np.sqrt(byte_fraction(mask))
            for mask in (_CAPITALS, _DIGITS, _SYMBOLS, _SPACES)
        ),
        np.log2(1 + sum_per_text(words.rows, word_lengths) / n_words) / 5,
        sum_per_text(words.rows, word_lengths <= 3) / n_words,
        sum_per_text(word_rows, word_counts - 1) / n_words,
        np.sqrt(max_word_repeats / n_words),
        sum_per_text(trigram_rows, trigram_counts - 1) / n_words,
        np.log2(n_bytes / n_lines) / 14,
        sum_per_text(
            lines.rows, _SENTENCE_ENDS[line_data[line_offsets[1:] - 1]][lines.numbers]
        )
        / n_lines,
        sum_per_text(line_rows, (line_counts - 1) * np.diff(line_offsets)[line_ids])
        / n_bytes,
    ]
