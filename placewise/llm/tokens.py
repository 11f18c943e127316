"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from placewise.llm.corpus import rebatch_by_text_bytes, select_texts, to_utf8_bytes

ID_BYTES = 4
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 48

# Latin-1 letters, as a string and as a regex over their UTF-8 bytes.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD_RE = re.compile(rb"(?:[A-Za-z]++|\xc3[^\x97\xb7])++")
_PUNCTUATION_BYTES = string.punctuation.encode()
_PROBE_TEXT = f" The the,  end.\n\tIt's 2024: {_LETTERS}?! Été (x) {string.ascii_letters}{string.punctuation} "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into pieces of at most `capacity` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`, packed as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Every row produces its own pieces, including duplicates and rows without an id. `tokenizer_path` points to a
    `tokenizers` library file, which is only needed on the driver.
    """
    if capacity < 1:
        raise ValueError("A piece must have room for at least one id.")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Tokenizer.from_file(tokenizer_path))
    )
    end_token = _ids_to_bytes([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            encoded_docs = [
                encoder_bc.value.encode(text) + end_token
                for text in to_utf8_bytes(batch["text"])
            ]
            rows, piece_indices, ids = zip(
                *(
                    (row, piece_index, encoded_doc[offset : offset + piece_bytes])
                    for row, encoded_doc in enumerate(encoded_docs)
                    for piece_index, offset in enumerate(
                        range(0, len(encoded_doc), piece_bytes)
                    )
                )
            )
            columns = [
                batch["doc_id"].take(pa.array(rows)),
                pa.array(piece_indices, pa.int32()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    pieces = select_texts(docs).mapInArrow(
        tokenize_and_split, "doc_id bigint, piece int, ids binary"
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def _ids_to_bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class _CachingEncoder(dict):
    """Tokenizer wrapper with a bounded per-word cache.

    Most tokenization time goes into normalization and pre-tokenization. If a probe text shows that the tokenizer is
    case-insensitive and encodes words independently, words are served from the cache, and uncached words of plain
    letters go directly to the subword model. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self.by_word = self._word_by_word(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT
        )

    def encode(self, text: bytes) -> bytes:
        return (
            self._word_by_word(text)
            if self.by_word
            else self._whole(text.decode(errors="replace"))
        )

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION_BYTES)
        if not (stem.isalpha() or _PLAIN_WORD_RE.fullmatch(stem)):
            ids = self._whole(word.decode(errors="replace"))
        elif len(stem) < len(word):
            ids = self[stem.lower()] + self[word[len(stem) :]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            normalized = (
                word.decode()
                if word.isascii()
                else word.decode().translate(self.spelling)
            )
            ids = array(
                "I", [token.id for token in self.model.tokenize(normalized)]
            ).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return _ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelled(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization, as the subword model receives it."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )
