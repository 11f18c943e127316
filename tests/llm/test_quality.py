from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from placewise.llm.factorization import FactorizationMachine, SparseRows
from placewise.llm.quality import (
    QualityModel,
    explain_quality,
    fit_quality_model,
    score_quality,
)
from placewise.llm.quality_features import NUM_KNOTS, extract_features, feature_count
from tests.llm.building import documents, preserves_conflicting_columns, prose, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def good(seed, length=60):
    return f"{prose(length, seed).capitalize()}."


def junk(seed, length=60):
    # Synthetic low-quality text: all caps with exclamation marks, one repeated word, or symbols between words.
    text = prose(length, seed)
    return [
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * length,
        text.replace(" ", " ### "),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (good if n % 2 else junk)(n, 10 + 9 * n)) for n in range(120)]
    labels = table(
        spark,
        [*((n, n % 2) for n in range(120)), (1, None), (None, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    return fit_quality_model(
        documents(spark, [*rows, rows[0], (None, "no id")]), labels
    )


@pytest.fixture
def random_case():
    rng = np.random.default_rng(0)
    features = np.concatenate([rng.permutation(12)[:size] for size in (1, 12, 5)])
    rows = SparseRows(np.array([0, 1, 13, 18]), features, rng.normal(size=18))
    return (
        FactorizationMachine(0.3, rng.normal(size=12), rng.normal(0, 0.3, (12, 4))),
        rows,
    )


def test_margins_match_explicit_pairwise_sum(random_case):
    fm, rows = random_case
    for margin, start, end in zip(fm.margins(rows), rows.bounds, rows.bounds[1:]):
        entries = list(zip(rows.features[start:end], rows.values[start:end]))
        interaction_sum = sum(
            fm.factors[i] @ fm.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert margin == approx(
            fm.bias + sum(fm.weights[i] * x for i, x in entries) + interaction_sum
        )


def test_margin_parts_match_sums_per_field_pair(random_case):
    (fm, rows), field_ids = random_case, np.arange(12) % 3
    for parts, start, end in zip(
        fm.margin_parts(rows, field_ids, 3), rows.bounds, rows.bounds[1:]
    ):
        entries = list(zip(rows.features[start:end], rows.values[start:end]))
        sums = np.zeros((3, 3))
        for i, x in entries:
            sums[field_ids[i], field_ids[i]] += fm.weights[i] * x
        for (i, x), (j, y) in combinations(entries, 2):
            sums[*sorted(field_ids[[i, j]])] += fm.factors[i] @ fm.factors[j] * x * y
        assert parts == approx([*sums.diagonal(), *sums[np.triu_indices(3, 1)]])


def test_gradient_matches_finite_differences(random_case):
    (fm, rows), labels = random_case, np.array([1, 0, 1])

    def perturbed_loss(feature, column, delta):
        params = np.column_stack([fm.weights, fm.factors])
        params[feature, column] += delta
        margins = FactorizationMachine(fm.bias, params[:, 0], params[:, 1:]).margins(
            rows
        )
        return (np.logaddexp(0, margins) - labels * margins).sum()

    for index, grad in np.ndenumerate(fm.gradient(rows, labels)):
        assert grad == approx(
            (perturbed_loss(*index, 1e-6) - perturbed_loss(*index, -1e-6)) / 2e-6,
            abs=1e-6,
        )


def test_learns_nonlinear_interaction_between_metadata_and_structure(spark):
    cases = [
        (n, kind, is_plain)
        for n, (_, kind, is_plain) in enumerate(
            product(range(60), ("prose", None), (True, False))
        )
    ]
    rows = [
        (n, good(n) if is_plain else junk(3 * n + 2), kind)
        for n, kind, is_plain in cases
    ]
    labels = {n: int(is_plain == (kind == "prose")) for n, kind, is_plain in cases}
    docs = table(spark, rows, "doc_id bigint, text string, `file.kind` string")
    model = fit_quality_model(
        docs,
        table(spark, list(labels.items())[:160], LABELS_SCHEMA),
        metadata=["file.kind"],
    )
    held_out = score_quality(docs, model).filter("doc_id >= 160").collect()
    assert all((row.score > 0.5) == labels[row.doc_id] for row in held_out)
    for (evidence,) in (
        explain_quality(docs.filter("doc_id >= 160"), model)
        .select("evidence")
        .collect()
    ):
        assert max(map(abs, evidence)) == abs(evidence.structure_with_metadata)


def test_evidence_sums_to_score_logit_including_edge_cases(spark, model):
    texts = [None, "", good(500), good(500), junk(501), good(1, 200_000), "日本語"]
    docs = (
        documents(spark, [(None, text) for text in texts])
        .selectExpr("*", "'old' AS evidence")
        .coalesce(1)
    )
    rows = explain_quality(score_quality(docs, model), model).collect()
    assert (
        preserves_conflicting_columns(rows)
        and explain_quality(docs.limit(0), model).isEmpty()
    )
    assert [1 / (1 + np.exp(-sum(row.evidence))) for row in rows] == approx(
        [row.score for row in rows]
    )


def test_load_preserves_scores_and_rejects_mismatched_features(spark, model, out):
    docs = documents(spark, [(1, good(500)), (2, junk(501)), (3, None)])
    model.save(spark, f"{out}/sound")
    QualityModel(model.machine, ("source",)).save(spark, f"{out}/unsound")

    loaded = QualityModel.load(spark, f"{out}/sound")

    assert score_quality(docs, loaded).collect() == score_quality(docs, model).collect()
    with pytest.raises(ValueError, match="other features"):
        QualityModel.load(spark, f"{out}/unsound")


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    texts = [
        None,
        "",
        good(500),
        good(500),
        *(junk(seed) for seed in (501, 502, 503)),
        " \n",
        "日本語",
    ]
    docs = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'old' AS score"
    )
    rows = score_quality(docs, model).collect()
    null_score, empty_score, good_score, duplicate_score, *other_scores = (
        row.score for row in rows
    )
    assert preserves_conflicting_columns(rows) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        null_score == empty_score
        and good_score == duplicate_score > 0.9
        and max(other_scores[:3]) < 0.1
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_end_of_long_text_affects_score(spark, model):
    prefix = good(1, 100_000)
    docs = documents(
        spark,
        [(1, f"{prefix} {good(2, 200_000)}"), (2, f"{prefix} {junk(3, 200_000)}")],
    )
    good_row, junk_row = score_quality(docs, model).select("score").collect()
    assert good_row.score > 0.5 > junk_row.score


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 2.5 / 3), ([(1, 1), (1, 0)], 0.25)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, good(1)), (2, None), (3, junk(3))])
    scored = score_quality(
        docs, fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored.collect()] == approx([score] * 3)


def test_training_sample_respects_size_limits_and_ignores_row_order(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        FactorizationMachine, "fit", lambda rows, *_: samples.append(rows)
    )
    docs = documents(spark, [(n, good(n)) for n in range(400)])
    labels = table(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    fit_quality_model(docs, labels, sample_rows=100)
    for df in (docs, docs.repartition(5, "text")):
        fit_quality_model(df, labels, max_entries=1_000)
    assert 70 < len(samples[0].bounds) < 130 and 900 < len(samples[1].features) <= 1_000
    assert samples[1].features.tolist() == samples[2].features.tolist()


def test_features_are_distinct_and_independent_of_other_rows_in_batch():
    texts = pa.array(["ab ab ab", None, "ab ab", "ab\nab\n", "", junk(3)])
    batch = extract_features(texts, np.zeros((6, 0), np.int64))
    assert feature_count(0) - NUM_KNOTS <= batch.features.max() < feature_count(0)
    for row in range(len(texts)):
        batched = batch.take(np.array([row]))
        unbatched = extract_features(texts[row : row + 1], np.zeros((1, 0), np.int64))
        assert batched.features.tolist() == sorted(
            set(unbatched.features)
        ) and batched.values == approx(unbatched.values)
