from itertools import pairwise, product

import numpy as np
import pytest

from placewise.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.building import documents, prose, table

# Synthetic languages: two with overlapping Latin alphabets and one in Cyrillic.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aoubdgnrz", "cc": "абвгдеиок"}
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(200, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]
    return fit_language_model(
        table(
            spark,
            [*rows, (90, None, "aa"), (91, "zzz", None), (None, "", "bb")],
            SCHEMA,
        )
    )


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, (19, 3))
    offsets = np.array([0, 6, 6, 7, 14, 19])
    for (start, end), runs in zip(
        pairwise(offsets), viterbi_decode(scores, offsets, 1.5), strict=True
    ):

        def score_path(labels):
            return scores[range(start, end), labels].sum() - 1.5 * sum(
                a != b for a, b in pairwise(labels)
            )

        best_path = max(
            map(list, product(range(3), repeat=end - start)), key=score_path
        )
        assert [
            label
            for run_start, run_end, label in runs
            for _ in range(run_start, run_end)
        ] == best_path


def test_segments_mixed_language_text_and_ignores_single_loanword(spark, model):
    segments = [
        f"{prose(30, 50, ALPHABETS['aa'])} dog {prose(30, 51, ALPHABETS['aa'])}",
        prose(20, 52, "oubdgrz"),
        "да",
    ]
    text = ". ".join(segments)

    row = identify_languages(documents(spark, [(1, text)]), model).first()

    assert [(text[span.start : span.end], span.lang) for span in row.spans] == list(
        zip(segments, ALPHABETS)
    )
    assert row.lang_pred == "aa" and 0.6 < row.score < 0.9


def test_identify_languages_handles_edge_cases(spark, model):
    cases = [(None, "und"), ("", "und"), ("12 ?! \N{COMBINING ACUTE ACCENT}", "und")]
    cases += [("ЖЖ", "cc"), ("ЖЖ", "cc"), ("İki", "aa")]
    cases += [(prose(60_000, 1, ALPHABETS["bb"]), "bb"), ("ou" * 100_000, "bb")]

    actual = identify_languages(
        documents(spark, [(None, text) for text, _ in cases]), model
    ).collect()

    assert [row.lang_pred for row in actual] == [lang for _, lang in cases]
    assert [row.score for row in actual[:5]] == [0, 0, 0, 1, 1]


def test_unseen_script_gets_low_confidence_prediction(model):
    [(lang, score, _)] = model.identify(["梦"], switch_penalty=20)
    assert lang in ALPHABETS and score < 0.6


def test_model_without_labelled_examples_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [(1, "text", None)], SCHEMA))
    assert identify_languages(
        documents(spark, [(1, "text")]), empty_model
    ).collect() == [(1, "und", 0.0, [])]
