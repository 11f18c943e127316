"""Tests for the built-in queries against the sample data and empty tables."""

from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from placewise.llm import queries
from placewise.llm.corpus import in_fold
from placewise.llm.html_blocks import Page
from placewise.llm.sql import get_query_sql
from placewise.llm.tokens import resolve_tokenizer_path
from placewise.llm.toxicity import fit_toxicity_model, score_toxicity
from placewise.sources.datasets import read_table
from tests.llm.building import sorted_rows

TABLES = ("documents", "embeddings", "labels", "pages")
QUERIES_WITH_SQL = (
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.best_matching_vectors,
    queries.source_divergences,
)
QUERIES_WITHOUT_SQL = (
    queries.document_languages,
    queries.packed_documents,
    queries.document_shards,
    queries.documents_without_repeats,
    queries.page_texts,
    queries.toxicity_scores,
    queries.sampled_segmentations,
    queries.tokenizer_alignments,
    queries.quality_scores,
)


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_data, query):
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
    expected = conn.sql(get_query_sql(query.__name__))
    actual = query(spark, sample_data).toArrow()
    assert actual.column_names == expected.columns and sorted_rows(actual) == sorted(
        expected.fetchall()
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, sample_data, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_held_out_language_accuracy(spark, sample_data):
    languages = read_column_by_id(sample_data, "documents", "lang")
    rows = queries.document_languages(spark, sample_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 4 == 2 for n in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_toxicity_recall(spark, sample_data):
    # The default sample holds out only six toxic documents, too few to estimate recall; sf0.1 holds out 97.
    large_sample_dir = str(Path(sample_data).with_name("sf0.1"))
    labels = read_column_by_id(large_sample_dir, "labels", "toxic")
    rows = [
        row
        for row in queries.toxicity_scores(spark, large_sample_dir).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels[row.doc_id] == label
                ]
            )
            > min_recall
        )


def test_held_out_quality_recall(spark, sample_data):
    large_sample_dir = str(Path(sample_data).with_name("sf0.1"))
    labels = read_column_by_id(large_sample_dir, "labels", "quality")
    rows = [
        row
        for row in queries.quality_scores(spark, large_sample_dir).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels[row.doc_id] == label
                ]
            )
            > min_recall
        )


def test_toxicity_model_trained_on_few_labels_generalizes_to_larger_sample(
    spark, sample_data
):
    large_sample_dir = str(Path(sample_data).with_name("sf0.1"))
    held_out = in_fold(0, 5)
    labels = read_table(spark, sample_data, "labels").filter(~held_out)
    model = fit_toxicity_model(read_table(spark, sample_data, "documents"), labels)

    test_df = read_table(spark, large_sample_dir, "documents").join(
        read_table(spark, large_sample_dir, "labels").filter(held_out), "doc_id"
    )
    rows = score_toxicity(test_df, model).select("toxic", "score").collect()

    for label, min_recall in ((0, 0.97), (1, 0.85)):
        assert (
            np.mean([(row.score >= 0.5) == label for row in rows if row.toxic == label])
            > min_recall
        )


def test_page_texts_extracts_article_content(spark, sample_data):
    pages = read_column_by_id(sample_data, "pages", "html")
    for row in queries.page_texts(spark, sample_data).collect():
        article = (
            pages.pop(row.page_id).partition("<article>")[2].partition("</article>")[0]
        )
        assert row.text == "\n\n".join(
            block.text for block in Page(article).blocks
        ) and row.n_chars == len(row.text)
    assert not pages


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_data
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    texts = read_column_by_id(sample_data, "documents", "text")
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    rows = queries.packed_documents(spark, sample_data).collect()
    assert all(
        row.ids_crc32 == crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert (
        len({row.sequence_id for row in rows})
        < sum(row.length for row in rows) / 4096 + 2
    )


def test_shards_cover_all_documents_and_are_balanced(spark, sample_data):
    texts = {
        n: text.encode()
        for n, text in read_column_by_id(sample_data, "documents", "text").items()
    }
    rows = queries.document_shards(spark, sample_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, crc32(text)) for n, text in texts.items()
    )
    assert np.ptp(np.bincount([row.shard for row in rows], minlength=16)) <= 1
