from collections import Counter

import pytest

from placewise.llm.id_sets import IdSet, join_annotations
from placewise.plans import joins
from placewise.plans.arrays import create_small_dataframe

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def ids(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "doc_id bigint"
    )


def count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_id_set_filters_exactly_at_bitmap_word_boundaries(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    unmatched_ids = [1 - 2**63, -63, -2, 1, 31, 32, 65, 2**40, None, None]
    docs_df = ids(spark, [*BOUNDARY_IDS, 0, *unmatched_ids])
    id_set = IdSet(ids(spark, [*BOUNDARY_IDS, 63, None]))

    assert Counter(row.doc_id for row in id_set.keep(docs_df).collect()) == Counter(
        [*BOUNDARY_IDS, 0]
    )
    assert Counter(row.doc_id for row in id_set.drop(docs_df).collect()) == Counter(
        unmatched_ids
    )


def test_id_set_avoids_shuffle_when_id_list_exceeds_broadcast_threshold(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4_000)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.range(6_400).toDF("doc_id")
    subset_df = docs_df.filter("doc_id % 3 = 0")
    id_set = IdSet(subset_df)

    assert count_shuffles(joins.lookup(docs_df, subset_df, ["doc_id"], "left_semi")) > 0
    assert (
        count_shuffles(id_set.keep(docs_df))
        == count_shuffles(id_set.drop(docs_df))
        == 0
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 400, 2**20])
def test_join_annotations_matches_left_join_at_any_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    doc_ids = [*range(200), 3, 4, None]
    annotations = {n: -n for n in range(0, 300, 3)}

    joined_df = join_annotations(
        ids(spark, doc_ids),
        create_small_dataframe(
            spark, annotations.items(), "doc_id bigint, note bigint"
        ),
    )

    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (doc_id, annotations.get(doc_id)) for doc_id in doc_ids
    )
