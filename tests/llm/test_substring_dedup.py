import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import without_repeated_passages
from placewise.llm import substring_dedup
from placewise.llm.chunking import Chunker, compute_gear_hashes
from placewise.llm.queries import documents_without_repeats
from placewise.llm.substring_dedup import remove_repeated_passages
from placewise.llm.windows import subtract_masked_windows
from placewise.plans import joins
from tests.llm.building import documents, preserves_conflicting_columns, prose, words


def brute_force(rows, within_documents=True):
    expected, seen = {}, {}
    for doc_id, text in sorted(rows):
        tokens, repeated = text.split(), set()
        for start in range(len(tokens) - 49):
            first = seen.setdefault(tuple(tokens[start : start + 50]), (doc_id, start))
            if first < (doc_id, start if within_documents else 0):
                repeated.update(range(start, start + 50))
        expected[doc_id] = " ".join(
            word for position, word in enumerate(tokens) if position not in repeated
        )
    return expected


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(prose(30, 0).encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(
            (2 * expected[-1] + int(compute_gear_hashes(byte[None])[0])) % 2**16
        )
    assert compute_gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    text = prose(2_000, 1).encode().split()
    before, after = (
        set(Chunker().chunks(tokens).digests)
        for tokens in (text, [*text[:700], b"new", *text[700:]])
    )
    assert len(before) > 200 and len(before - after) <= 6


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(1, 1), Chunker(3, 9), Chunker(20, 2)]
)
@pytest.mark.parametrize(
    "vocabulary", [words(500, 0), list("abcdefgh"), ["a", "b" * 40]]
)
def test_same_context_produces_same_chunk(chunker, vocabulary):
    rng, vocabulary = random.Random(0), [word.encode() for word in vocabulary]
    text = rng.choices(vocabulary, k=400)
    for start, end, digest, context_start, context_end in zip(*chunker.chunks(text)):
        assert (
            context_start <= start
            and end <= context_end
            and context_end - context_start <= chunker.reach
        )
        if 0 <= context_start and context_end <= len(text):
            for prefix_len, suffix_len in [(0, 0), (0, 30), (1, 1), (30, 0), (30, 30)]:
                other_text = (
                    rng.choices(vocabulary, k=prefix_len)
                    + text[context_start:context_end]
                    + rng.choices(vocabulary, k=suffix_len)
                )
                chunks = chunker.chunks(other_text)
                assert chunks.digests[
                    chunks.starts == start - context_start + prefix_len
                ].tolist() == [digest]


def test_subtracts_masked_windows_from_runs_including_sign_bit():
    assert subtract_masked_windows(
        [0, 3, 60, 128], {0: 2 - 2**63, 1: 1}
    ).tolist() == [0, 1, 2, 3, 60, 63, 65, 128]
    assert subtract_masked_windows([5, 64], {}).tolist() == [5, 64] and not len(
        subtract_masked_windows([5, 64], {0: -1})
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    rows, expected = [], {}
    for n in range(120):
        size = (49, 50, 51, 200)[n % 4]
        passage = prose(size, n % 40)
        head = prose(1 + n % 37, 1_000 + n)
        tail = prose(1 + n % 23, 2_000 + n, "aéñ梦")
        rows.append((n, f"{head} <{n}\n{passage}\n{n}> {tail}"))
        expected[n] = (
            rows[-1][1] if n < 40 or size < 50 else f"{head} <{n}\n{n}> {tail}"
        )

    assert (
        dict(
            remove_repeated_passages(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    passage = prose(60, 1)
    inner_passage = prose(70, 2)
    long_passage = prose(80_000, 3)
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, passage, ""),
        (3, "kept\n" + "\n\t".join(words(60, 1)), "kept"),
        (3, "kept\n" + "\n\t".join(words(60, 1)), "kept"),
        (4, f"{inner_passage} and {inner_passage} again", f"{inner_passage} and again"),
        (5, None, None),
        (6, "", ""),
        (7, long_passage, long_passage),
        (8, f"before {long_passage} after", "before after"),
        (9, "echo " * 500, "echo"),
        (10, "echo " * 500, ""),
        (None, passage, passage),
    ]

    actual = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases])
    ).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        case[::2] for case in cases
    )
    assert [row.removed_spans for row in actual if row.doc_id == 8] == [
        [(7, 8 + len(long_passage))]
    ]
    assert preserves_conflicting_columns(actual)


def test_deduplicates_within_documents_when_enabled(spark):
    passage = prose(70, 2)
    docs = documents(spark, [(1, f"{passage} and {passage} again"), (2, "echo " * 500)])
    cleaned = remove_repeated_passages(docs, within_documents=True)
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        1: f"{passage} and again",
        2: "echo",
    }


def test_query_and_pipeline_stage_deduplicate_within_documents(spark, tmp_path):
    passage, folder = prose(50, 2), str(tmp_path)
    docs = documents(spark, [(1, f"{passage} and {passage} again")])
    docs.write.parquet(f"{folder}/documents.parquet")
    for cleaned in (
        documents_without_repeats(spark, folder),
        without_repeated_passages(spark, docs, folder),
    ):
        assert [row.text for row in cleaned.collect()] == [f"{passage} and again"]


def test_removes_full_passage_when_earlier_document_shares_only_one_line(spark):
    rows, expected = [], {}
    for n in range(0, 120, 3):
        line = prose(25, n)
        passage = f"{prose(6, 1_000 + n)} {line} {prose(24, 2_000 + n)}"
        for doc_id, middle in enumerate([line, passage, passage], n):
            head = f"{prose(30, 3_000 + doc_id)} <{doc_id}"
            tail = f"{doc_id}> {prose(30, 4_000 + doc_id)}"
            rows.append((doc_id, f"{head} {middle} {tail}"))
            expected[doc_id] = f"{head} {tail}" if doc_id == n + 2 else rows[-1][1]

    assert (
        dict(
            remove_repeated_passages(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("within_documents", [True, False])
def test_overlapping_passages_match_brute_force(spark, within_documents):
    rng = random.Random(0)
    sources = [
        words(1_500, 1),
        [word[0] for word in words(1_500, 2)],
        words(7, 3) * 200,
    ]
    rows = []
    for n in range(200):
        text = []
        for source in rng.choices(sources, k=4):
            text += source[rng.randrange(len(source)) :][
                : rng.randint(10, 80)
            ] * rng.choice([1, 1, 2])
        rows.append((n, " ".join(text)))

    cleaned = remove_repeated_passages(
        documents(spark, rows), within_documents=within_documents
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == brute_force(
        rows, within_documents
    )


def test_skewed_passage_matches_brute_force_without_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(substring_dedup, "BUNDLES_PER_CORE", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    calls = []
    original_first_masks = substring_dedup._first_masks
    monkeypatch.setattr(
        substring_dedup,
        "_first_masks",
        lambda bundles: calls.append(bundles) or original_first_masks(bundles),
    )
    middles = [prose(70, n // 6 if n % 3 else 999) for n in range(150)]
    rows = [
        (75 - n, f"{prose(20, 1_000 + n)} {middle} {prose(20, 2_000 + n)}")
        for n, middle in enumerate(middles)
    ]

    cleaned = remove_repeated_passages(documents(spark, rows))

    assert (
        dict(cleaned.select("doc_id", "text").collect()) == brute_force(rows)
        and len(calls) == 2
    )


def test_shared_line_is_not_a_candidate_and_shared_passage_is_shuffled_in_bundles(
    spark,
):
    line, passage = prose(15, 0), prose(5_000, 1)
    rows = [
        (n, f"{prose(60, 100 + n)} {line if n else passage} {prose(60, 200 + n)}")
        for n in range(100)
    ]
    texts = documents(spark, [*rows, (100, passage)]).select("doc_id", "text")

    candidates = texts.join(
        substring_dedup._find_candidate_runs(texts, 50, Chunker()), "doc_id"
    ).checkpoint()
    bundles = substring_dedup._build_window_bundles(candidates, 50).checkpoint()

    assert sorted(row.doc_id for row in candidates.collect()) == [0, 100]
    assert np.mean([len(row.digests) for row in bundles.collect()]) > 10
    plan = (
        substring_dedup._first_masks(bundles.repartition(4, "core"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


def test_sample_documents_match_brute_force(spark, sample_data):
    rows = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .selectExpr("doc_id", "coalesce(text, '')")
        .collect()
    )
    cleaned = documents_without_repeats(spark, sample_data).collect()
    assert {
        row.doc_id: " ".join((row.text or "").split()) for row in cleaned
    } == brute_force(rows)


def test_rejects_min_words_too_small_for_chunker(spark):
    with pytest.raises(ValueError, match="sure to hold"):
        remove_repeated_passages(documents(spark, []), min_words=20)
