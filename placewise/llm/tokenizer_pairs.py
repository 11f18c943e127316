"""Encode texts with a pair of tokenizers and map their token ids to the bytes they represent."""

import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placewise.llm.words import (
    Words,
    sizes_to_offsets,
    make_byte_mask,
    from_byte_buffer,
    to_byte_buffer,
    concat_segments,
)

CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

_PROBE_TEXT = (
    " The the,  end.\n\n\tIt's 2024: Été (x) \N{NO-BREAK SPACE} 日本 <s> ".encode()
)


class ByteLevelTokenizer:
    """Wrapper for a byte-level tokenizer from the `tokenizers` library. Special tokens are encoded as plain text."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        # Byte-level vocabularies map printable Latin-1 to itself, and all other bytes to U+0100 onwards.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
        ]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 256)
        )
        tokens = map(self.model.id_to_token, range(self.model.get_vocab_size()))
        self.spellings = [
            (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, prefixed_texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text. Texts must start with a space."""
        # Set on every call, because the setting is lost when the tokenizer is serialized to an executor.
        self.model.encode_special_tokens = True
        return [
            encoding.ids
            for encoding in self.model.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model that adds its own leading space (dummy prefix)."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.spellings = [
            (
                bytes.fromhex(piece[3:5])
                if self.model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                self.model.id_to_piece(list(range(len(self.model))))
            )
        ]

    def encode(self, prefixed_texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text. Texts must start with a space."""
        return self.model.encode([text[1:] for text in prefixed_texts], num_threads=1)


class TokenizerPair:
    """Tokenizers A and B, each loaded from a SentencePiece `.model` file or else a byte-level `tokenizers` file.

    Merges never cross a position that no vocabulary entry spans. Texts are therefore split before each space, unless
    some entry contains the preceding byte followed by a space, and the resulting words are encoded once and cached.
    If a probe text shows that either tokenizer depends on context across these splits, texts are encoded whole.
    """

    def __init__(self, a_path: str, b_path: str):
        self.sides = [
            (SentencePieceTokenizer if p.endswith(".model") else ByteLevelTokenizer)(p)
            for p in (a_path, b_path)
        ]
        self.spellings = [
            pa.array(tokenizer.spellings, pa.large_binary()) for tokenizer in self.sides
        ]
        self.token_bytes = [
            pc.binary_length(vocab).to_numpy() for vocab in self.spellings
        ]
        bytes_before_space = (
            re.findall(rb"(?s).(?= )", token)
            for tokenizer in self.sides
            for token in tokenizer.spellings
        )
        self._holds_on = make_byte_mask(
            b" " + b"".join(byte for matches in bytes_before_space for byte in matches)
        )
        self._known: dict[bytes, bytes] = {}
        word_level_ids = [
            ids[0].as_py() for ids in self.encode(pa.array([_PROBE_TEXT[1:]]))
        ]
        if word_level_ids != [
            tokenizer.encode([_PROBE_TEXT.decode()])[0] for tokenizer in self.sides
        ]:
            self._holds_on[:] = True

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return A's and B's token ids for each text, encoded with a leading space.

        Both lists are empty if the text is null or empty, or does not round-trip through both tokenizers.
        """
        data, offsets = to_byte_buffer(texts)
        sizes = np.diff(offsets)
        data = np.insert(data, offsets[:-1][sizes > 0], ord(" "))
        offsets = sizes_to_offsets(sizes + (sizes > 0))
        words = self._words(data, offsets)
        word_offsets = words.rows.searchsorted(np.arange(len(offsets)))

        encodings, is_lossless = [], np.ones(len(texts), bool)
        for ids_per_distinct_word, vocab in zip(
            self._encode_words(words.spellings()), self.spellings
        ):
            ids_per_word = ids_per_distinct_word.take(words.numbers)
            ids, id_offsets = (
                ids_per_word.flatten(),
                ids_per_word.offsets.to_numpy()[word_offsets],
            )
            decoded = concat_segments(vocab.take(ids), id_offsets)
            is_lossless &= pc.equal(decoded, from_byte_buffer(data, offsets)).to_numpy(
                zero_copy_only=False
            )
            encodings.append((ids, np.diff(id_offsets)))
        return tuple(
            pa.ListArray.from_arrays(
                sizes_to_offsets(counts * is_lossless),
                ids.filter(np.repeat(is_lossless, counts)),
            )
            for ids, counts in encodings
        )

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~self._holds_on[data[:-1]]
        # Keep a trailing space with its word: SentencePiece would treat a lone space as an empty text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            from_byte_buffer(data, boundaries), boundaries.searchsorted(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> list[pa.ListArray]:
        """Return each tokenizer's ids per word. The cache packs both into one byte string, with B's ids bit-inverted."""
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(cache_misses) > CACHED_WORDS:
            self._known = {
                word: ids for word, ids in zip(words, packed) if ids is not None
            }
        texts = [words[index].decode(errors="replace") for index in cache_misses]
        for index, a_ids, b_ids in zip(
            cache_misses, *(tokenizer.encode(texts) for tokenizer in self.sides)
        ):
            packed[index] = array("i", a_ids + [~token for token in b_ids]).tobytes()
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = packed[index]

        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = (
            sizes_to_offsets(np.fromiter(map(len, packed), np.int64, len(packed)))
            // ids.itemsize
        )
        a_offsets = sizes_to_offsets(ids >= 0)[offsets]
        encodings = (a_offsets, ids[ids >= 0]), (offsets - a_offsets, ~ids[ids < 0])
        return [pa.ListArray.from_arrays(*encoding) for encoding in encodings]
