"""Language identification with support for mixed-language texts.

Each word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then labels all words jointly, with a penalty for each language switch, so that a
loanword takes the language of its sentence while a quoted paragraph becomes a separate span.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.corpus import (
    BATCH_BYTES,
    stratified_sample,
    rebatch_by_text_bytes,
    select_texts,
)
from placewise.llm.hashing import to_code_points, iter_ngram_buckets

UNDETERMINED = "und"
# Unicode scripts detected individually. Letters from any other script share a single fallback category.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Gujarati",
    "Gurmukhi",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Kannada",
    "Katakana",
    "Khmer",
    "Lao",
    "Latin",
    "Malayalam",
    "Myanmar",
    "Oriya",
    "Sinhala",
    "Tamil",
    "Telugu",
    "Thai",
    "Tibetan",
)
# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.01
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
SMOOTHING = 0.02
MAX_LANGUAGES = 256
MAX_SCORES_PER_BATCH = 2**18

_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_BUCKETS = 2**BUCKET_BITS
_NUM_FEATURES = _NUM_BUCKETS + _OTHER_SCRIPT + 1 + len(SCRIPTS)
_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
)


class _TokenizedText(NamedTuple):
    """Lowercased code points (0 outside words), plus each word's start offset, exclusive end offset and script."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of n-gram buckets (`weights`) and per-script language masks (`candidates`)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    script_table: np.ndarray

    def identify(
        self, texts: Sequence[str], switch_penalty: float
    ) -> list[tuple[str, float, list]]:
        """Return the dominant language, confidence score and language spans for each text."""
        words = _words(texts, self.script_table)
        text_offsets = np.cumsum(
            [MAX_NGRAM_LENGTH, *(len(text) + MAX_NGRAM_LENGTH for text in texts)]
        )
        word_offsets = np.searchsorted(words.starts, text_offsets)
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not (self.languages and len(words.starts)):
            return results

        scores = self._word_scores(words)
        cumulative_letters = np.append(0, np.cumsum(words.ends - words.starts))
        for row, path in enumerate(
            viterbi_decode(scores, word_offsets, switch_penalty)
        ):
            if path:
                starts, ends, labels = np.array(path).T
                letter_counts = np.bincount(
                    labels, cumulative_letters[ends] - cumulative_letters[starts]
                )
                dominant = letter_counts.argmax()
                log_probs = sum(
                    scores[a:b].sum(axis=0, dtype=float)
                    for a, b, label in path
                    if label == dominant
                )
                posterior = (
                    1 / np.exp(np.minimum(log_probs - log_probs[dominant], 50)).sum()
                )
                span_bounds = (
                    words.starts[starts] - text_offsets[row],
                    words.ends[ends - 1] - text_offsets[row],
                )
                spans = [
                    (int(a), int(b), self.languages[label])
                    for a, b, label in zip(*span_bounds, labels)
                ]
                results[row] = (
                    self.languages[dominant],
                    float(posterior * letter_counts[dominant] / letter_counts.sum()),
                    spans,
                )
        return results

    def _word_scores(self, words: _TokenizedText) -> np.ndarray:
        """Return each word's log likelihoods, using the n-grams that start in it or at the preceding separator."""
        scores = np.zeros((len(words.starts), len(self.languages)), np.float32)
        batch_ids = words.starts // (MAX_SCORES_PER_BATCH // len(self.languages))
        for indices in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            first, last = words.starts[indices[0]] - 1, words.ends[indices[-1]]
            ngrams = iter_ngram_buckets(
                words.points[first : last + MAX_NGRAM_LENGTH],
                MAX_NGRAM_LENGTH,
                BUCKET_BITS,
            )
            position_scores = sum(
                self.weights.take(buckets[: last - first + 1], axis=0)
                for buckets in ngrams
            )
            bounds = (
                np.column_stack(
                    [words.starts[indices] - 1, words.ends[indices]]
                ).ravel()
                - first
            )
            scores[indices] = np.add.reduceat(position_scores, bounds)[::2]
        # Scale the scores down because overlapping n-grams count the same evidence multiple times.
        return np.where(
            self.candidates.take(words.scripts, axis=0),
            scores / MAX_NGRAM_LENGTH,
            np.float32(-np.inf),
        )


def fit_language_model(
    docs: DataFrame, rows_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on `text` and non-null `lang`, sampling about `rows_per_language` full documents per language."""
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    script_table = _build_script_table()
    broadcast_table = docs.sparkSession.sparkContext.broadcast(script_table)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in rebatch_by_text_bytes(batches):
            for group in (
                pa.table(batch)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
                .to_pylist()
            ):
                features = _count_features(
                    _words(group["text_list"], broadcast_table.value)
                )
                counts[group["lang"]] = counts.get(group["lang"], 0) + features
        for lang, features in counts.items():
            seen = np.flatnonzero(features)
            yield pa.record_batch(
                {
                    "cell": seen * len(languages) + languages.index(lang),
                    "times": features[seen],
                }
            )

    sample = (
        stratified_sample(labelled, "lang", rows_per_language)
        .filter("text IS NOT NULL")
        .select("lang", "text")
    )
    totals = (
        sample.mapInArrow(count_partition_features, "cell bigint, times bigint")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_NUM_BUCKETS])
    )
    # Smoothing towards the mean over all languages limits the influence of a rare n-gram; unseen n-grams are neutral.
    background = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + 1 / _NUM_BUCKETS
    )
    candidates = script_freqs >= MIN_SCRIPT_SHARE
    candidates |= ~candidates.any(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages),
        np.log(ngram_freqs / background + SMOOTHING),
        candidates,
        script_table,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row, predicted from its text alone.

    Each span has one `lang` and covers the zero-based character range [`start`, `end`). `lang_pred` is the language
    whose spans contain the most letters, with ties broken alphabetically. `score` is that language's fraction of the
    letters multiplied by its posterior probability on those letters. Null texts and texts without letters get `und`,
    a score of 0 and no spans, as do all texts if the model has no languages. Duplicate rows and rows with a null id
    each produce an output row. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 4)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            languages, scores, spans = zip(
                *broadcast_model.value.identify(
                    batch["text"].to_pylist(), switch_penalty
                )
            )
            columns = [
                batch["doc_id"],
                pa.array(languages),
                pa.array(scores),
                pa.array(spans, _SPANS_TYPE),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "spans"]
            )

    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return select_texts(docs).mapInArrow(predict_partition, schema)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> Iterator[list[tuple[int, int, int]]]:
    """Run Viterbi decoding on a batch of texts, where text i corresponds to `scores[offsets[i] : offsets[i + 1]]`.

    Yields each text's runs as (start row, exclusive end row, label). The forward pass is vectorized across texts.
    """
    lengths = np.diff(offsets)
    starts_by_length = offsets[:-1][np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    # Score of the best path to each label, relative to the best overall. A value below -penalty implies a switch.
    relative_scores = np.empty_like(scores)
    state = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for position, num_active in enumerate(active_counts.tolist()):
        rows = starts_by_length[:num_active] + position
        state = state[:, :num_active]
        state += scores.take(rows, axis=0).T
        state -= state.max(axis=0)
        relative_scores[rows] = state.T
        np.maximum(state, -penalty, out=state)

    for text_start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        runs = []
        while end > text_start:
            label = int(relative_scores[end - 1].argmax())
            start = text_start + _index_after_last_below(
                relative_scores[text_start:end, label], -penalty
            )
            runs.append((start, end, label))
            end = start
        yield runs[::-1]


def _index_after_last_below(values: np.ndarray, threshold: float) -> int:
    """Return the index after the last value below `threshold`, or 0. Cost scales with its distance from the end."""
    end, stride = len(values), 256
    while end:
        start = max(end - stride, 0)
        if len(below := np.flatnonzero(values[start:end] < threshold)):
            return start + int(below[-1]) + 1
        end, stride = start, 8 * stride
    return 0


def _words(texts: Sequence[str], script_table: np.ndarray) -> _TokenizedText:
    """Tokenize texts into runs of same-script letters, joining them with padding so no n-gram spans two texts."""
    # The dotted capital I is the only character that expands when lowercased, which would shift offsets.
    code_points = to_code_points(
        (" " * MAX_NGRAM_LENGTH).join(["", *texts, ""]).replace("İ", "i").lower()
    )
    scripts = script_table.take(code_points)
    if len(marks := np.flatnonzero(scripts == _MARK)):
        run_starts = np.where(np.diff(marks, prepend=-2) > 1, marks, 0)
        scripts[marks] = scripts[np.maximum.accumulate(run_starts) - 1]
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] != _NO_LETTER]
    ends = boundaries[scripts[boundaries - 1] != _NO_LETTER]
    return _TokenizedText(
        code_points * (scripts != _NO_LETTER), starts, ends, scripts[starts]
    )


def _count_features(words: _TokenizedText) -> np.ndarray:
    """Return a feature vector of n-gram bucket counts followed by per-script letter counts."""
    positions = np.flatnonzero(words.points[:-1] | words.points[1:])
    ngrams = iter_ngram_buckets(words.points, MAX_NGRAM_LENGTH, BUCKET_BITS)
    letter_counts = np.bincount(
        words.scripts.astype(np.int64) + _NUM_BUCKETS,
        words.ends - words.starts,
        _NUM_FEATURES,
    )
    return sum(
        np.bincount(buckets[positions], minlength=_NUM_FEATURES) for buckets in ngrams
    ) + letter_counts.astype(np.int64)


def _build_script_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), _NO_LETTER, np.uint8)
    script_pattern = regex.compile(
        "|".join(rf"(\p{{Script={name}}}+)" for name in SCRIPTS)
    )
    for run in regex.finditer(r"(\p{M}+)|\p{L}+", all_chars):
        table[slice(*run.span())] = _MARK if run[1] else _OTHER_SCRIPT
        for script_match in (
            () if run[1] else script_pattern.finditer(all_chars, *run.span())
        ):
            table[slice(*script_match.span())] = _OTHER_SCRIPT + script_match.lastindex
    return table
