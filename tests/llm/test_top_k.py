import math

import numpy as np
import pytest

from placewise.llm import top_k as search
from tests.llm.building import table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors, query_ids, k):
    rows, vectors = [], {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_handles_ties_duplicates_and_invalid_rows_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "COMPONENTS_PER_TASK", 150)
    vectors = dict(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (700, 3)) / 3).tolist(), -50
        )
    )
    vectors |= {1_000: [], 1_010: [0.5]}
    invalid_rows = [(2_000, None), (2_010, [1.0, None, 1.0]), (2_020, [math.nan] * 3)]
    invalid_rows += [(2_030, [math.inf]), (None, [9.0] * 3)]
    df = table(spark, [*vectors.items(), (0, vectors[0]), *invalid_rows], SCHEMA)

    result_df = search.search_top_k(df, df.filter("vec_id % 10 = 0"))

    assert sorted(result_df.collect()) == brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = table(spark, [(0, [1.0]), (1, [-1.0])], SCHEMA)
    assert sorted(search.search_top_k(df, df).collect()) == [
        (0, 1, 1, -65_536),
        (1, 1, 0, -65_536),
    ]


def test_scores_stay_exact_beyond_double_precision(spark):
    vectors = {n: [(2**30 + 1) / 256, (n + 1) / 256] for n in range(8)}
    df = table(spark, vectors.items(), SCHEMA)
    assert sorted(search.search_top_k(df, df).collect()) == brute_force(
        vectors, vectors, 5
    )


def test_raises_on_int64_score_overflow(spark):
    df = table(spark, [(0, [1e9]), (1, [1e9])], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        search.search_top_k(df, df)


def test_prunes_most_blocks_when_adjacent_vectors_are_similar():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-200, 200, (50, 16)), 64, axis=0) + rng.integers(
        -5, 5, (3_200, 16)
    )
    ids = np.arange(3_200)
    query_ids = np.arange(0, 3_200, 100)
    index = search.BlockIndex(search.make_blocks(ids, vectors))

    _, neighbour_ids, _ = index.search(query_ids, vectors[query_ids], 5)

    scores = np.where(
        query_ids[:, None] == ids, -(10**9), vectors[query_ids] @ vectors.T
    )
    assert (
        neighbour_ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.blocks_scored < 0.05 * len(query_ids) * len(index.ids)


def test_shuffles_queries_to_few_segments_when_adjacent_vectors_are_similar(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "COMPONENTS_PER_TASK", 64 * 16)
    probe_counts, original_search = [], search._search
    monkeypatch.setattr(
        search,
        "_search",
        lambda *args: probe_counts.append(args[0].count()) or original_search(*args),
    )
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.uniform(-1, 1, (50, 16)), 64, axis=0) + rng.uniform(
        -0.02, 0.02, (3_200, 16)
    )
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)

    result_df = search.search_top_k(df, df.filter("vec_id % 100 = 0"))

    assert sorted(result_df.collect()) == brute_force(
        dict(enumerate(vectors.tolist())), range(0, 3_200, 100), 5
    )
    assert sum(probe_counts) < 0.05 * 32 * 50
