"""A classifier for texts whose toxicity comes from a small number of words.

The model learns *cues*: character n-grams, such as words or stems, that match words in toxic texts. A toxic text is
modelled as a mixture of clean text and matching words at an unknown density. Two matching words are therefore
significant in a sentence, but not in a long report, where they may occur by chance. A cue that almost never occurs
in clean text is *decisive*: it applies regardless of text length.

Repeated words are counted once, so evidence does not grow in proportion to text length. To compensate, long texts
are also scored over overlapping windows of doubling sizes, with words deduplicated per window.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix

import ahocorasick
import numpy as np

from placewise.llm.hashing import to_code_points, iter_ngram_buckets

# Prefix cues may be longer than infix cues. Both limits include the spaces around the word.
MAX_STEM_LENGTH = 12
MAX_INFIX_LENGTH = 5
MIN_CUE_BYTES = 5
BUCKET_BITS = 24
# A candidate must be at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 3
# A text is dense in a cue if the cue matches at least two distinct words and this fraction of all its words.
DENSITY_THRESHOLD = 0.005
CONFIDENCE_THRESHOLD = 0.99
# Minimum G-statistic to select a cue, over either the toxic texts not yet covered by a cue or all toxic texts.
MIN_G_STATISTIC_NEW_TEXTS = 17.0
MIN_G_STATISTIC_OVERALL = 21.0
# Cues are selected from thousands of candidates, but each has few stems, so a 5% significance level suffices for stems.
MIN_G_STATISTIC_STEMS = 3.84

_DENSITY_GRID = np.append(0, 2.0 ** np.arange(-12, 0))
_Match = tuple[int, str, tuple[int, str]]


@dataclass(frozen=True)
class ScanConfig:
    """Text scanning settings. Neither setting truncates the text.

    A text longer than `window_words` words is scored both whole and in windows that start at that size and double.
    Matching words are distinguished by up to `word_reach` characters on either side of the cue, so that separate
    occurrences still count in scripts without spaces.
    """

    window_words: int = 500
    word_reach: int = 2 * MAX_STEM_LENGTH


@dataclass(frozen=True)
class CueClassifier:
    """A cue-based toxicity classifier.

    `ratios` maps each cue to its likelihood ratio between mixed-in toxic words and clean words. A word is assigned
    the first cue in `ratios` that it contains. `decisive` maps each decisive cue to the probability that a text
    containing it is toxic. `density_shares` holds the mixture weight of each density among toxic texts.
    """

    base_rate: float = 0.0
    ratios: dict[str, float] = field(default_factory=dict)
    decisive: dict[str, float] = field(default_factory=dict)
    density_shares: np.ndarray | None = None
    reading: ScanConfig = ScanConfig()

    @classmethod
    def fit(
        cls,
        toxic: Sequence[str],
        clean: Sequence[str],
        base_rate: float,
        scan_config: ScanConfig = ScanConfig(),
    ) -> "CueClassifier":
        """Fit on texts of lowercase words and spaces. `base_rate` is the fraction of toxic texts in the corpus."""
        cues = (
            _select_cues(toxic, clean, scan_config.word_reach)
            if toxic and clean
            else []
        )
        if not cues:
            return cls(base_rate)
        matcher = cls(base_rate, dict.fromkeys(cues), reading=scan_config)
        toxic_cues, clean_cues = (
            [matcher.marks(text) for text in texts] for texts in (toxic, clean)
        )
        toxic_counts, clean_counts = (
            Counter(cue for text_cues in class_cues for cue in text_cues)
            for class_cues in (toxic_cues, clean_cues)
        )
        true_pos, false_pos = (
            Counter(cue for text_cues in class_cues for cue in set(text_cues))
            for class_cues in (toxic_cues, clean_cues)
        )

        ratios = {}
        decisive = {}
        total_clean_words = sum(map(_estimate_word_count, clean))
        clean_weight = (1 - base_rate) / base_rate * len(toxic) / len(clean)
        for cue in cues:
            ratios[cue] = (
                toxic_counts[cue]
                / toxic_counts.total()
                * total_clean_words
                / (clean_counts[cue] + 0.5)
            )
            if true_pos[cue] >= 8 and true_pos[cue] >= CONFIDENCE_THRESHOLD * (
                true_pos[cue] + clean_weight * false_pos[cue]
            ):
                decisive[cue] = true_pos[cue] / (
                    true_pos[cue] + clean_weight * false_pos[cue] + 0.5
                )
        model = cls(base_rate, ratios, decisive, reading=scan_config)
        log_likelihoods = np.array(
            [model._log_likelihoods(*example) for example in zip(toxic, toxic_cues)]
        )
        return replace(model, density_shares=_fit_mixture_weights(log_likelihoods))

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic, or the base rate if it has no words."""
        if not self.ratios:
            return self.base_rate
        matches = list(self._find(text))
        word_to_cue = _map_words_to_cues(matches)
        text_cues = list(word_to_cue.values())
        log_ratios_by_scale = [
            self._log_likelihoods(text, text_cues),
            *self._in_windows(text, matches, word_to_cue),
        ]
        # Averaging over same-size windows lets one toxic window dominate without accumulating chance matches.
        lift = max(
            (np.exp(np.minimum(log_ratios, 30)) @ self.density_shares).mean()
            for log_ratios in log_ratios_by_scale
        )
        posterior = float(
            self.base_rate * lift / (self.base_rate * lift + 1 - self.base_rate)
        )
        return max([posterior, *(self.decisive.get(cue, 0.0) for cue in text_cues)])

    def marks(self, text: str) -> list[str]:
        """Return the cue assigned to each distinct matching word in the text."""
        return (
            list(_map_words_to_cues(self._find(text)).values()) if self.ratios else []
        )

    def _in_windows(
        self, text: str, matches: list[_Match], word_to_cue: dict[str, str]
    ) -> Iterator[np.ndarray]:
        """Yield log-likelihood ratios of half-overlapping windows, for each window size below the text's length.

        Yields nothing if there are no matches.
        """
        window_size = self.reading.window_words
        if not matches or (num_words := _estimate_word_count(text)) <= window_size:
            return
        word_to_id = {word: word_id for word_id, word in enumerate(word_to_cue)}
        positions, word_ids = np.array(
            [(position, word_to_id[word]) for position, word, _ in matches]
        ).T
        word_scores = np.log1p(
            np.outer([self.ratios[cue] for cue in word_to_cue.values()], _DENSITY_GRID)
        )
        while window_size < num_words:
            edges = np.linspace(
                0, len(text), math.ceil(2 * num_words / window_size) + 1, dtype=int
            )
            half_sizes = np.array(
                [
                    _estimate_word_count(text[start:end])
                    for start, end in pairwise(edges.tolist())
                ]
            )
            window_scores = -np.outer(half_sizes[:-1] + half_sizes[1:], _DENSITY_GRID)
            match_windows = np.clip(
                edges.searchsorted(positions) - [[1], [2]], 0, len(window_scores) - 1
            )
            pair_windows, pair_words = np.divmod(
                np.unique(match_windows * len(word_to_cue) + word_ids), len(word_to_cue)
            )
            np.add.at(window_scores, pair_windows, word_scores[pair_words])
            yield window_scores
            window_size *= 2

    def _log_likelihoods(self, text: str, text_cues: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio of the matched cues at each density, relative to clean text."""
        return sum(
            np.log1p(_DENSITY_GRID * self.ratios[cue]) for cue in text_cues
        ) - _DENSITY_GRID * _estimate_word_count(text)

    def _find(self, text: str) -> Iterator[_Match]:
        return _iter_cue_matches(self._finder, text, self.reading.word_reach)

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        return _finder(self.ratios)


def _select_cues(
    toxic: Sequence[str], clean: Sequence[str], context_chars: int
) -> list[str]:
    """Greedily select the best-scoring candidate and exclude the words it matches, until none is significant.

    Candidates are tested on whether toxic texts contain them, or are dense in them, more often than clean texts.
    Stems of the selected cues are appended last to cover rarer variants. A stem qualifies if two cues share it or
    if the additional words it matches are also associated with toxic texts.
    """
    candidates = _candidates(toxic, clean)
    texts = [*toxic, *clean]
    if not candidates:
        return []
    cue_ids, text_ids, word_ids = _find_cue_occurrences(
        candidates, texts, context_chars
    )
    pairs, pair_ids = np.unique(cue_ids * len(texts) + text_ids, return_inverse=True)
    pair_cue, pair_text = np.divmod(pairs, len(texts))
    is_toxic = np.arange(len(texts)) < len(toxic)
    min_dense_words = np.maximum(
        DENSITY_THRESHOLD * np.array([*map(_estimate_word_count, texts)]), 2
    )[pair_text]
    # Break ties in favour of longer n-grams, which match less often by chance. Cap the bonus, as word endings vary.
    length_bonus = 1 + 0.01 * np.minimum([*map(len, candidates)], 8)

    cues = []
    uncovered_texts = is_toxic.copy()
    unmatched_words = np.ones(word_ids.max() + 1, bool)
    while True:
        word_counts = np.bincount(pair_ids, unmatched_words[word_ids])
        scores = np.zeros(len(candidates))
        for pair_mask in (word_counts >= 1, word_counts >= min_dense_words):
            matched_texts = pair_text[pair_mask]
            matched_cues = pair_cue[pair_mask]
            false_pos = np.bincount(
                matched_cues, ~is_toxic[matched_texts], len(candidates)
            )
            for text_mask, threshold in (
                (is_toxic, MIN_G_STATISTIC_OVERALL),
                (uncovered_texts, MIN_G_STATISTIC_NEW_TEXTS),
            ):
                true_pos = np.bincount(
                    matched_cues, text_mask[matched_texts], len(candidates)
                )
                statistic = _g_statistic(
                    true_pos, text_mask.sum(), false_pos, len(clean)
                )
                scores = np.maximum(
                    scores, statistic * ((statistic >= threshold) & (true_pos >= 2))
                )
        if not scores.any():
            break
        best = np.argmax(scores * length_bonus)
        cues.append(candidates[best])
        unmatched_words[word_ids[cue_ids == best]] = uncovered_texts[
            text_ids[cue_ids == best]
        ] = False
    stems = (
        {commonprefix(pair) for pair in pairwise(sorted(cues))}
        .intersection(candidates)
        .difference(cues)
    )
    pair_mask = np.bincount(pair_ids, unmatched_words[word_ids]) > 0
    true_pos, false_pos = (
        np.bincount(pair_cue, pair_mask & class_mask[pair_text])
        for class_mask in (is_toxic, ~is_toxic)
    )
    significant_ids = np.flatnonzero(
        _g_statistic(true_pos, len(toxic), false_pos, len(clean))
        >= MIN_G_STATISTIC_STEMS
    )
    prefixes = {cue[:length] for cue in cues for length in range(len(cue))}
    return cues + sorted(
        stems | prefixes.intersection(candidates[cue_id] for cue_id in significant_ids),
        reverse=True,
    )


def _candidates(toxic: Sequence[str], clean: Sequence[str]) -> list[str]:
    """Return character n-grams overrepresented in toxic texts, based on document frequency per hash bucket."""
    toxic_counts, clean_counts = (
        np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(texts)))
        for texts in (toxic, clean)
    )
    for counts, texts in ((toxic_counts, toxic), (clean_counts, clean)):
        for text in texts:
            counts[
                np.concatenate(
                    [buckets for *_, buckets in _iter_ngram_buckets(f" {text} ")]
                )
            ] += 1
    is_candidate = toxic_counts >= max(math.sqrt(len(toxic)) / 6, 2)
    is_candidate[is_candidate] = (
        toxic_counts[is_candidate] / len(toxic)
        >= clean_counts[is_candidate] / len(clean) * MIN_LIFT
    )

    ngrams = set()
    for padded in (f" {text} " for text in toxic):
        for length, starts, buckets in _iter_ngram_buckets(padded):
            ngrams.update(
                padded[start : start + length]
                for start in starts[is_candidate[buckets]].tolist()
            )
    return sorted(ngram for ngram in ngrams if len(ngram.encode()) >= MIN_CUE_BYTES)


def _iter_ngram_buckets(padded: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each allowed cue length with the start offsets and hash buckets of the eligible n-grams."""
    code_points = to_code_points(padded)
    is_space = code_points == ord(" ")
    starts = np.arange(len(code_points))
    for length, buckets in enumerate(
        iter_ngram_buckets(code_points, MAX_STEM_LENGTH, BUCKET_BITS), 1
    ):
        starts = starts[: np.searchsorted(starts, len(buckets))]
        if length > 2:
            starts = starts[~is_space[starts + length - 2]]
        if length == MAX_INFIX_LENGTH + 1:
            starts = starts[is_space[starts]]
        yield length, starts, buckets[starts]


def _find_cue_occurrences(
    cues: Sequence[str], texts: Sequence[str], context_chars: int
) -> np.ndarray:
    """Return a 3 x N array of cue, text and word ids, with one column per distinct match."""
    automaton = _finder(cues)
    word_to_id = {}
    parts = []
    for text_id, text in enumerate(texts):
        matches = _iter_cue_matches(automaton, text, context_chars)
        occurrences = {
            (cue_id, text_id, word_to_id.setdefault(word, len(word_to_id)))
            for _, word, (cue_id, _) in matches
        }
        parts.append(np.array(list(occurrences), np.int64).reshape(-1, 3))
    return np.concatenate(parts).T


def _finder(cues: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue_id, cue in enumerate(cues):
        automaton.add_word(cue, (cue_id, cue))
    automaton.make_automaton()
    return automaton


def _iter_cue_matches(
    automaton: ahocorasick.Automaton, text: str, context_chars: int
) -> Iterator[_Match]:
    """Yield `(end_index, word, (cue_id, cue))` per match, clipping the word to `context_chars` around `end_index`."""
    padded = f" {text} "
    for end_index, cue_entry in automaton.iter(padded):
        before = padded[max(end_index - context_chars, 0) : end_index]
        after = padded[end_index : end_index + context_chars]
        yield end_index, before.rpartition(" ")[2] + after.partition(" ")[0], cue_entry


def _map_words_to_cues(matches: Iterable[_Match]) -> dict[str, str]:
    """Map each distinct word in `matches` to its matching cue with the lowest id."""
    best_by_word = {}
    for _, word, cue_entry in matches:
        best_by_word[word] = min(cue_entry, best_by_word.get(word, cue_entry))
    return {word: cue for word, (_, cue) in best_by_word.items()}


def _estimate_word_count(text: str) -> int:
    """Estimate the word count from non-space characters, which is fast and works for scripts without spaces."""
    return -(-(len(text) - text.count(" ")) // 5)


def _g_statistic(
    true_pos: np.ndarray, num_toxic: int, false_pos: np.ndarray, num_clean: int
) -> np.ndarray:
    """Return each cue's G-statistic, or zero if the cue is no more frequent in toxic texts than in clean ones."""

    def log_likelihood(counts: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1))
            for n in (counts, total - counts)
        )

    alt_log_likelihood = log_likelihood(true_pos, num_toxic) + log_likelihood(
        false_pos, num_clean
    )
    return (
        2
        * (
            alt_log_likelihood
            - log_likelihood(true_pos + false_pos, num_toxic + num_clean)
        )
        * (true_pos * num_clean > false_pos * num_toxic)
    )


def _fit_mixture_weights(log_likelihoods: np.ndarray, num_iter: int = 30) -> np.ndarray:
    """Fit mixture weights, one per column, by expectation-maximization. Smoothing keeps every weight above zero."""
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    weights = np.ones(likelihoods.shape[1])
    for _ in range(num_iter):
        weights = (likelihoods * weights / (likelihoods @ weights)[:, None]).sum(
            axis=0
        ) + 0.5
    return weights / weights.sum()
