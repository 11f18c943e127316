"""Vectorized word tokenization of text columns, operating on UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: `rows` holds each word's text index, `numbers` its index in `distinct`."""

    rows: np.ndarray
    numbers: np.ndarray
    distinct: pa.Array

    @classmethod
    def runs(cls, texts: pa.Array, byte_mask: np.ndarray) -> "Words":
        """Tokenize into maximal runs of the bytes in `byte_mask` (see `make_byte_mask`). Null texts yield no words."""
        data, offsets = to_byte_buffer(texts)
        is_word_byte = byte_mask[data]
        follows_word_byte = np.concatenate(([False], is_word_byte))
        follows_word_byte[offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = data[is_word_byte]
        words = from_byte_buffer(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls.of(words, np.flatnonzero(is_word_start).searchsorted(offsets))

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Build from a flat array of `words`, where consecutive `offsets` delimit the words of each text."""
        encoded = words.dictionary_encode()
        return cls(
            offsets_to_segment_ids(offsets),
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
        )

    def spellings(self) -> list[bytes]:
        """Return the distinct words."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their `len(texts) + 1` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `to_byte_buffer`. The data is not copied, so re-slicing it with different offsets is cheap."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `parts` within each segment delimited by `offsets`."""
    data, part_offsets = to_byte_buffer(parts)
    return from_byte_buffer(data, part_offsets[offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, for segments delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of small non-negative integers, and their counts."""
    bits = int(second.max(initial=0)).bit_length()
    pairs, counts = np.unique(
        first.astype(np.int64) << bits | second, return_counts=True
    )
    return pairs >> bits, pairs & (1 << bits) - 1, counts
