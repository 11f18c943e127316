"""Restore words obfuscated by leetspeak ("1d10t"), spacing ("i d i o t") or repetition ("idiooot").

Obfuscation is modelled as a noisy channel. Each input character has a few candidate decodings with associated
costs, which together form a lattice. Viterbi decoding finds the path that minimizes channel cost plus surprisal
under a character language model. Homoglyphs from other alphabets are treated as leetspeak next to Latin letters.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import rebatch_by_text_bytes, select_texts
from placewise.llm.hashing import to_code_points

# Leetspeak characters mapped to the letters they can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Cyrillic and then Greek homoglyphs, mapped to the Latin letters they resemble.
HOMOGLYPHS = dict(zip("аеорсухѕіј" "αικνορυ", "aeopcyxsij" "aikvopu", strict=True))
# Separators inserted between the letters of a word. The last five are invisible.
SEPARATOR_CHARS = " *,-./_~·\u00ad\u200b\u200c\u200d\u2060"

# Channel costs, in nats.
LEET_AS_LETTER_COST = 1.0
LEET_AS_SYMBOL_COST = 6.0
LEET_AS_SYMBOL_IN_WORD_COST = 11.0
SEPARATOR_DROP_COST = 0.5
SEPARATOR_KEEP_COST = 3.5
# The first or last letter of a spaced-out span may be an ordinary one-letter word, so its space is cheap to keep.
OUTER_SPACE_KEEP_COST = 0.5
STAR_AS_VOWEL_COST = 2.0
REPEAT_DROP_COST = 1.0
DOUBLE_DROP_COST = 4.0

# The 4-gram model's alphabet: a word boundary, a to z, and five buckets for all other letters.
NUM_SYMBOLS = 32
NUM_CONTEXTS = NUM_SYMBOLS**3
SMOOTHING = 5.0
# A double letter is flagged only if its surprisal, or that of either of the next two symbols, exceeds this.
UNUSUAL_DOUBLE_COST = 7.0

_OTHER, _SPACER, _LEET, _LETTER, _LOOKALIKE = range(5)


@dataclass(frozen=True)
class Deobfuscator:
    """A noisy-channel decoder for obfuscated text.

    `symbols` and `kinds` map each code point to its model symbol and character class. `surprise` holds the
    language model's surprisal for each n-gram, in nats.
    """

    symbols: np.ndarray
    kinds: np.ndarray
    surprise: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the character language model on all texts in `docs`. An empty corpus gives a uniform model."""
        symbols = _build_symbol_table()
        char_classes = np.where(symbols > 0, _LETTER, _OTHER).astype(np.uint8)
        (
            char_classes[to_code_points(SEPARATOR_CHARS)],
            char_classes[to_code_points("".join(LEET_SUBSTITUTIONS))],
        ) = (_SPACER, _LEET)
        char_classes[to_code_points("".join(HOMOGLYPHS))] = _LOOKALIKE
        return cls(
            symbols, char_classes, _compute_surprisal(_count_ngrams(docs, symbols))
        )

    def restore(self, texts: Sequence[str | None]) -> list[str]:
        """Lowercase and deobfuscate the texts, replacing non-letters with spaces. Nulls become empty strings."""
        if not texts:
            return []
        joined = _normalize_text(
            "\0".join((text or "").replace("\0", "\n") for text in texts)
        )
        parts, prev_end, decode_cache = [], 0, {}
        for start, end in self._suspects(to_code_points(joined)):
            span = joined[start:end]
            if span not in decode_cache:
                decode_cache[span] = self.decode(span)
            parts += joined[prev_end:start], decode_cache[span]
            prev_end = end
        code_points = to_code_points("".join([*parts, joined[prev_end:]]))
        cleaned = np.where(
            (self.kinds.take(code_points) >= _LETTER) | (code_points == 0),
            code_points,
            np.uint32(ord(" ")),
        )
        return cleaned.tobytes().decode("utf-32-le").split("\0")

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span of lowercase text."""
        surprisal = self.surprise.data
        symbols = self.symbols.data
        paths = {0: (0.0, None)}
        padded = f"\n\n{span}\n\n\n"
        for position, char in enumerate(f"{span}\n"):
            next_paths = {}
            for candidate, channel_cost in _candidate_decodings(
                padded[position : position + 5], bool(symbols[ord(char)])
            ):
                symbol = symbols[ord(candidate)] if candidate else None
                for context, (cost, backpointer) in paths.items():
                    if candidate:
                        ngram = context * NUM_SYMBOLS + symbol
                        cost = cost + surprisal[ngram]
                        backpointer = (backpointer, candidate)
                        context = ngram % NUM_CONTEXTS if symbol else 0
                    if (
                        context not in next_paths
                        or cost + channel_cost < next_paths[context][0]
                    ):
                        next_paths[context] = (cost + channel_cost, backpointer)
            paths = next_paths
        letters, backpointer = [], paths[0][1]
        while backpointer:
            backpointer, letter = backpointer
            letters.append(letter)
        return "".join(reversed(letters[1:]))

    def _suspects(self, code_points: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the `(start, end)` offsets of spans that look obfuscated. Ordinary words skip decoding."""
        char_classes = self.kinds.take(code_points)
        is_letter = char_classes >= _LETTER
        in_word = char_classes >= _LEET
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        if not len(starts):
            return iter(())
        gap_starts = ends[:-1]
        gap_ends = starts[1:]
        is_single_char = ends - starts == 1
        is_separator_gap = (
            (gap_ends - gap_starts <= 3)
            & (char_classes[gap_starts] == _SPACER)
            & (char_classes[gap_ends - 1] == _SPACER)
        )
        is_single_nonspace = (gap_ends - gap_starts == 1) & (
            code_points[gap_starts] != ord(" ")
        )
        should_merge = is_separator_gap & (
            is_single_nonspace | is_single_char[:-1] & is_single_char[1:]
        )

        is_flagged = char_classes == _LEET
        is_flagged[:-1] &= (code_points[:-1] != ord("!")) | is_letter[1:]
        is_latin = is_letter & (code_points < 128)
        is_homoglyph = char_classes == _LOOKALIKE
        is_flagged[1:] |= (
            is_latin[:-1] & is_homoglyph[1:] | is_homoglyph[:-1] & is_latin[1:]
        )
        is_repeat = (code_points[1:] == code_points[:-1]) & is_letter[1:]
        is_flagged[2:] |= is_repeat[1:] & is_repeat[:-1]
        repeat_positions = np.flatnonzero(is_repeat) + 1
        context_symbols = self.symbols.take(
            np.pad(code_points, 3)[repeat_positions + np.arange(6)[:, None]]
        )
        surprisals = [
            self.surprise.take(_encode_ngrams(context_symbols[offset : offset + 4]))
            for offset in range(3)
        ]
        is_flagged[
            repeat_positions[np.max(surprisals, axis=0) > UNUSUAL_DOUBLE_COST]
        ] = True
        is_flagged[gap_starts[should_merge & is_single_nonspace]] = is_flagged[
            gap_starts[1:][should_merge[1:] & should_merge[:-1]]
        ] = True

        starts, ends = (
            starts[np.append(True, ~should_merge)],
            ends[np.append(~should_merge, True)],
        )
        flagged_spans = np.unique(
            np.searchsorted(starts, np.flatnonzero(is_flagged), "right") - 1
        )
        return (
            (start, end)
            for start, end in zip(
                starts[flagged_spans].tolist(), ends[flagged_spans].tolist()
            )
            if is_letter[start:end].any()
        )


def _normalize_text(text: str) -> str:
    """Lowercase the text after NFKC normalization, which maps full-width, circled and similar forms to plain letters."""
    return unicodedata.normalize("NFKC", text).lower()


def _candidate_decodings(window: str, is_letter: bool) -> list[tuple[str, float]]:
    """Return `(decoding, cost)` candidates for the middle character of a five-character window.

    Each decoding is a letter, a space (word boundary) or an empty string (deletion).
    """
    prev2_char, prev_char, char, next_char, next2_char = window
    if char in HOMOGLYPHS and any("a" <= other <= "z" for other in window):
        candidates = [
            (char, LEET_AS_SYMBOL_COST),
            (HOMOGLYPHS[char], LEET_AS_LETTER_COST),
        ]
    elif is_letter:
        candidates = [(char, 0.0)]
    elif char in LEET_SUBSTITUTIONS:
        symbol_cost = (
            LEET_AS_SYMBOL_IN_WORD_COST
            if prev_char.isalnum() and next_char.isalnum()
            else LEET_AS_SYMBOL_COST
        )
        candidates = [
            (" ", symbol_cost),
            *((letter, LEET_AS_LETTER_COST) for letter in LEET_SUBSTITUTIONS[char]),
        ]
    elif char in SEPARATOR_CHARS:
        is_outer = char == " " and "\n" in (prev2_char, next2_char)
        candidates = [
            (" ", OUTER_SPACE_KEEP_COST if is_outer else SEPARATOR_KEEP_COST),
            ("", SEPARATOR_DROP_COST),
        ]
        if char == "*" and prev_char.isalpha() and next_char.isalpha():
            candidates += [(vowel, STAR_AS_VOWEL_COST) for vowel in "aeiou"]
    else:
        return [(" ", 0.0)]
    if char == prev_char:
        candidates.append(
            (
                "",
                (
                    REPEAT_DROP_COST
                    if char in (prev2_char, next_char)
                    else DOUBLE_DROP_COST
                ),
            )
        )
    return candidates


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = np.zeros(len(code_points), np.uint8)
    for letter_run in regex.finditer(
        r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        symbols[slice(*letter_run.span())] = (
            27 + code_points[slice(*letter_run.span())] % 5
        )
    symbols[ord("a") : ord("z") + 1] = range(1, 27)
    return symbols


def _encode_ngrams(symbols: Sequence[np.ndarray]) -> np.ndarray:
    """Encode three context symbols and a target symbol as a 4-gram id, truncating the context at a word boundary."""
    ngram_ids = symbols[3].astype(np.int32)
    in_word = True
    for lag in (1, 2, 3):
        context_symbols = symbols[3 - lag] * in_word
        ngram_ids += context_symbols * np.int32(NUM_SYMBOLS**lag)
        in_word = context_symbols > 0
    return ngram_ids


def _count_ngrams(docs: DataFrame, symbols: np.ndarray) -> np.ndarray:
    """Count how often each symbol follows each context in the corpus."""
    broadcast_symbols = docs.sparkSession.sparkContext.broadcast(symbols)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
        for batch in rebatch_by_text_bytes(batches):
            encoded = broadcast_symbols.value.take(
                to_code_points(
                    _normalize_text(" ".join(["  ", *batch["text"].to_pylist(), ""]))
                )
            )
            counts += np.bincount(
                _encode_ngrams(
                    [encoded[:-3], encoded[1:-2], encoded[2:-1], encoded[3:]]
                ),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "gram bigint, times bigint")
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["times"].to_numpy()
    return counts


def _compute_surprisal(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's negative log probability in each context, interpolated with lower-order n-gram models."""
    ngram_counts = np.append(0, counts[1:]).reshape([NUM_SYMBOLS] * 4)
    probability = 1 / NUM_SYMBOLS
    for num_dropped in (3, 2, 1, 0):
        marginal_counts = ngram_counts.sum(axis=tuple(range(num_dropped)))
        probability = (marginal_counts + SMOOTHING * probability) / (
            marginal_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    # Repeated word boundaries have zero cost, so a run of non-letters between two words counts once.
    return np.append(0, -np.log(probability).ravel()[1:]).astype(np.float32)
