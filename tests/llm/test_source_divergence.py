import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placewise.llm import source_divergence as divergence
from placewise.llm import vocabulary
from placewise.llm.source_divergence import compute_source_divergence
from placewise.llm.sql import get_query_sql
from placewise.llm.transducer import NOT_FOUND, Transducer
from placewise.plans import joins, ordering
from tests.comparing import collect_sorted_rows
from tests.llm.building import table, words

SCHEMA = "lang string, source string, text string"
TERMS = st.lists(st.sampled_from(b"ab\xff"), min_size=1, max_size=6).map(bytes)


def make_edge_case_corpus():
    rng = random.Random(3)
    word_pool = [*words(40, 1), "Été", "ÉTÉ", "日本", "a-b_c", "x9Y", "\U0001f30d", "￮"]

    def make_text(bias_offset):
        return " ".join(
            rng.choices(word_pool + word_pool[bias_offset : bias_offset + 5] * 3, k=25)
        )

    rows = [
        (lang, f"s{n % 7}" if n % 3 else "hot", make_text(n % 7))
        for lang in ("en", "de", None)
        for n in range(40)
    ]
    rows += [
        ("en", None, make_text(0)),
        ("en", "", make_text(1)),
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        rows[0],
    ]
    return rows + [
        ("rare", "one", "too few"),
        ("rare", "two", "documents"),
        ("alone", "one", ""),
        (None, None, None),
    ]


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("lang", "source", "text").toArrow())
        return sorted(conn.sql(get_query_sql("source_divergences")).fetchall())


@pytest.mark.parametrize("as_if_large", [False, True])
def test_nulls_duplicates_and_groups_without_terms_match_reference_sql(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(vocabulary, "SHARD_BYTES", 60)
        monkeypatch.setattr(vocabulary, "ROWS_PER_LANE", 40)
        monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
        monkeypatch.setattr(divergence, "TILE_TERMS", 16)
        monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 0)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = table(spark, make_edge_case_corpus(), SCHEMA).repartition(3)
    actual = collect_sorted_rows(compute_source_divergence(docs))
    assert (
        actual == run_reference_sql(docs)
        and ("rare", "one", "pair", "two", 0, 1) in actual
    )


def test_matches_hand_computed_example(spark):
    docs = table(
        spark, [("en", "x", "a a a a a b"), ("en", "y", "A b B b b b")], SCHEMA
    )
    # With two terms and six tokens per source, the smoothed share is 7 / 10 for a count of five and 3 / 10 for a
    # count of one. Each term's language-wide share is 1 / 2.
    pair_score = 2 * (400_000_000**2 // 1_000_000_002)
    term_score = 200_000_000**2 // 1_200_000_002
    assert collect_sorted_rows(compute_source_divergence(docs, min_documents=2)) == [
        ("en", "x", "pair", "y", pair_score, 1),
        ("en", "x", "term", "a", term_score, 1),
        ("en", "y", "pair", "x", pair_score, 1),
        ("en", "y", "term", "b", term_score, 1),
    ]


def test_breaks_ties_by_utf8_order_without_truncating_long_terms(spark):
    long_term = "n" * 200_000
    docs = table(
        spark,
        [
            ("en", "x", f"\U0001f30d ￮ z {long_term}o {long_term}"),
            ("en", "y", "a " * 50),
        ],
        SCHEMA,
    )
    terms = compute_source_divergence(docs, min_documents=1, top_terms=4).filter(
        "source = 'x' AND part = 'term'"
    )
    assert collect_sorted_rows(terms, "rank", "item") == [
        (1, long_term),
        (2, f"{long_term}o"),
        (3, "z"),
        (4, "￮"),
    ]


def test_shares_are_exact_when_product_overflows_int64(spark):
    counts = spark.sql(
        "SELECT explode(array(9223372034L, 9223372035L, 7000000000000L)) AS n, 5L AS n_terms"
    )
    for count, share in counts.select(
        "n", divergence._share("n", "9000000000001L")
    ).collect():
        assert share == 1 + 10**9 * (count + 2) // (9_000_000_000_001 + 10)


@given(st.sets(TERMS, max_size=60), st.lists(TERMS, max_size=60))
def test_transducer_ranks_known_terms_rejects_unknown_terms_and_is_minimal(
    terms, probes
):
    sorted_terms = sorted(terms)
    lookups = [*terms, *probes, b""]
    transducer = Transducer.of(sorted_terms)
    assert transducer.ranks(pa.array(lookups)).tolist() == [
        sorted_terms.index(t) if t in terms else NOT_FOUND for t in lookups
    ]
    prefixes = {b""} | {
        term[:length] for term in terms for length in range(len(term) + 1)
    }
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.accepting) == len(suffix_sets)


def test_transducer_rejects_unsorted_terms():
    with pytest.raises(ValueError, match="ascending"):
        Transducer.of([b"b", b"a"])
