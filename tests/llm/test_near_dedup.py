import random
from itertools import combinations

import numpy as np
import pytest

from placewise.llm import near_dedup
from placewise.llm.minhash import MinHashConfig
from placewise.llm.near_dedup import find_near_duplicates
from placewise.plans.arrays import create_small_dataframe
from tests.llm.building import documents, prose, words


def brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id, _ in rows
    )


def apply_random_edits(base, num_edits, seed):
    edited = list(base)
    for index in random.Random(seed).sample(range(len(base)), num_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def test_chains_threshold_pairs_and_edge_cases_match_brute_force(spark):
    chain_words = words(400, 1)
    threshold_words = words(104, 2)
    long_words = words(60_000, 3)
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 12)]
    random.Random(0).shuffle(chain)
    at_threshold = [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    rows = list(
        enumerate(
            [
                *chain,
                *at_threshold,
                *edge_cases,
                " ".join(long_words),
                apply_random_edits(long_words, 50, 0),
            ],
            -3,
        )
    )
    rows += rows[:2]

    actual = find_near_duplicates(documents(spark, [*rows, (None, chain[0])])).collect()

    assert sorted(actual) == brute_force(rows)


def test_tiling_preserves_links_for_large_groups_and_frequent_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 8)
    base, passage = words(120, 4), prose(70, 5)
    group = [apply_random_edits(base, 1 + n % 5, n) for n in range(150)]
    texts_with_passage = [
        f"{passage} {prose(28, 100 + n // 2)} {n}" for n in range(100)
    ]
    rows = list(
        enumerate(
            [
                *group[::-1],
                *texts_with_passage,
                *(f"{passage} {prose(30, n)}" for n in range(300, 400)),
            ]
        )
    )

    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force(rows)


def test_large_group_scales_linearly_when_first_member_is_an_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    tile_row_counts = []
    original_links = near_dedup._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    base = words(200, 6)
    rows = list(
        enumerate(
            [
                apply_random_edits(base, 5, 0),
                *(apply_random_edits(base, 3, n) for n in range(1, 2_000)),
                " ".join(base),
            ]
        )
    )

    assert {
        row.component_id
        for row in find_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert sum(tile_row_counts) < 25 * len(rows)


def test_template_families_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    # These unique suffix lengths (in words) give Jaccard similarities of 0.69, 0.74 and 0.76.
    # In the last family, the documents are connected only through the shortest one.
    families = [[55] * 60, [43] * 60, [39] * 60, [*range(43, 103), 25]]
    doc_specs = [
        (family, suffix_length)
        for family, members in enumerate(families)
        for suffix_length in members
    ]
    rows = [
        (n, f"{prose(250, family)} {prose(suffix_length, 10 + n)}")
        for n, (family, suffix_length) in enumerate(doc_specs)
    ]
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force(rows)


def test_distinct_templated_documents_are_compared_only_with_pivots(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_links(tiles, *args),
    )
    template = prose(250, 0)
    rows = [(n, f"{template} {prose(55, n)}") for n in range(1, 4_001)]

    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == len(
        rows
    )
    assert (
        tile_row_counts[0] < 5 * len(rows) and tile_row_counts[1] == 0
    ), tile_row_counts


def test_templated_near_duplicate_pairs_are_compared_only_with_pivots(
    spark, monkeypatch
):
    tile_row_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_links(tiles, *args),
    )
    template = prose(250, -9_999)
    rows = [(n, f"{template} {prose(55, n // 2)} {n}") for n in range(2_000)]

    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )

    assert dict(result_df.collect()) == {n: n - n % 2 for n, _ in rows}
    assert (
        tile_row_counts[0] < 6 * len(rows) and tile_row_counts[1] == 0
    ), tile_row_counts


def test_low_overlap_documents_in_different_components_are_never_linked(spark):
    rng = random.Random(0)
    template = prose(250, -9_999)
    minhash = MinHashConfig()
    rows = [
        (n, n // 3, f"{template} {prose(rng.randint(20, 120), n // 3)}")
        for n in range(150)
    ]
    shingles = {
        doc_id: set(minhash.shingles(text.encode()).tolist())
        for doc_id, _, text in rows
    }
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, component bigint, text string"
    )

    is_isolated = dict(near_dedup._find_low_overlap_docs(docs, minhash).collect())

    cross_component_pairs = [
        (a, b) for a, b in combinations(shingles, 2) if a // 3 != b // 3
    ]
    links = [
        (a, b)
        for a, b in cross_component_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    assert links and set(is_isolated.values()) == {True, False}
    assert not any(
        is_isolated.get(a) or is_isolated.get(b) or {a, b} <= is_isolated.keys()
        for a, b in links
    )


def test_long_near_duplicates_are_distributed_across_tiles_by_byte_size(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "WEIGHT_BYTES", 100)
    tile_sizes, original_links = [], near_dedup._links

    def links_spy(tiles, *args):
        tile_sizes.extend(
            row["count"]
            for row in tiles.groupBy("pivot", "low", "high").count().collect()
        )
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    base = words(1_000, 7)
    rows = list(enumerate(apply_random_edits(base, 1 + n % 40, n) for n in range(100)))

    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force(rows)
    assert max(tile_sizes) < 20


def make_signature_pairs(minhash, shared, own, count):
    rng = np.random.default_rng(0)
    unions = (
        rng.integers(2**63, size=shared + 2 * own).astype(np.uint64)
        for _ in range(count)
    )
    signature_bytes = b"".join(
        minhash.signature(shingles)
        for union in unions
        for shingles in (union[own:], union[:-own])
    )
    return np.frombuffer(signature_bytes, np.uint16).reshape(2 * count, -1), np.arange(
        2 * count
    ).reshape(-1, 2)


def test_pairs_at_threshold_are_candidates_and_not_pruned():
    minhash = MinHashConfig()
    signatures, pairs = make_signature_pairs(minhash, shared=90, own=15, count=500)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (agreement.mean(), agreement.std()) == pytest.approx(
        (0.75, (0.75 * 0.25 / 240) ** 0.5), abs=0.005
    )
    assert minhash.share_a_band(signatures[::2], signatures[1::2]).diagonal().all()
    assert len(minhash.survivors(signatures, pairs)) == 500


def test_dissimilar_pairs_are_pruned_more_aggressively_at_higher_miss_probability():
    signatures, pairs = make_signature_pairs(
        MinHashConfig(), shared=40, own=30, count=200
    )
    assert not len(MinHashConfig().survivors(signatures, pairs))
    signatures, pairs = make_signature_pairs(
        MinHashConfig(), shared=62, own=19, count=200
    )
    assert len(MinHashConfig(miss_probability=0.01).survivors(signatures, pairs)) < 20
    assert len(MinHashConfig().survivors(signatures, pairs)) > 20
