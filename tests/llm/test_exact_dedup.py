from hashlib import sha256

import numpy as np
import pytest

from placewise.llm import exact_dedup
from placewise.llm.exact_dedup import Snapshot, deduplicate_batch, find_exact_duplicates
from placewise.llm.fuse_filter import FuseFilter
from placewise.plans.checkpoints import measure
from tests.llm.building import documents, prose


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 5_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size) * 7
    fuse_filter = FuseFilter.of(np.repeat(keys, 2))
    assert fuse_filter.contains(keys).all()
    assert fuse_filter.contains(-1 - np.arange(50_000)).mean() == pytest.approx(
        1 / 256, rel=0.3
    )


def test_large_fuse_filter_uses_under_ten_bits_per_key():
    assert 8 * len(FuseFilter.of(np.arange(200_000)).cells) < 10 * 200_000


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_DIGITS", 1)
    long_text = prose(100_000, 0)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        long_text,
        f"{long_text}.",
        long_text,
        *(f"text {n % 23}" for n in range(60)),
        None,
        "a",
    ]
    rows = [*enumerate(texts, -5), (-2, "a"), (None, "a")]

    actual = find_exact_duplicates(documents(spark, rows), batches=3).collect()

    expected = []
    for doc_id, text in rows[:-1]:
        group_ids = [
            other_id
            for other_id, other_text in rows[:-1]
            if (other_text or "") == (text or "")
        ]
        digest = sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids), digest)
        )
    assert sorted(actual) == sorted(expected)


def test_deduplicates_new_batch_against_saved_snapshot(spark, out, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 100)
    existing_df = documents(spark, [(n, f"text {n}") for n in range(300)])
    Snapshot.of(existing_df, deduplicate_batch(existing_df)).save(out)
    snapshot = Snapshot.load(existing_df, out)

    result_df = deduplicate_batch(
        documents(spark, [(900, "text 7"), (901, "new"), (902, "new")]), [snapshot]
    )

    assert sorted(row[:3] for row in result_df.collect()) == [
        (900, 7, False),
        (901, 902, False),
        (902, 902, True),
    ]
    assert snapshot.screen(measure(spark.range(3_000).toDF("key"))).count() < 40
