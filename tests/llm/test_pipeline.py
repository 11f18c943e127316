from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from placewise.llm.packing import assemble_sequences
from placewise.llm.tokens import resolve_tokenizer_path
from placewise.operators import components
from placewise.plans import joins
from tests.llm.building import documents, preserves_conflicting_columns, prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run(spark, data_dir, texts, labels):
    docs = table(
        spark,
        [(n, text, None, "web", text and len(text) or None) for n, text in texts],
        DOCUMENTS_SCHEMA,
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stages = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    return [stage.collect() for stage in stages]


@pytest.fixture
def planted():
    passage = prose(80, 500)
    original = prose(200, 501)
    # The toxic examples are synthetic test data.
    texts = [(n, prose(60, n) + " idiot" * (n < 20)) for n in range(100)]
    texts += [(100, f"{prose(50, 100)} 1d10t"), (101, texts[50][1]), texts[51]]
    texts += [(102, original), (103, f"{original} more")]
    texts += [
        (104, f"{prose(90, 104)} {passage}"),
        (105, f"{passage} {prose(90, 105)}"),
        (106, passage),
    ]
    return [
        *texts,
        (107, None),
        (108, ""),
        (None, "unnamed"),
        (109, prose(30_000, 109, "abcefgh")),
    ]


def test_each_stage_removes_only_expected_content(spark, tmp_path, planted):
    stages = run(spark, tmp_path, planted, [(n, int(n < 20)) for n in range(100)])

    ids = [{n for n, _ in planted}, *({row.doc_id for row in rows} for rows in stages)]
    assert [before - after for before, after in pairwise(ids)] == [
        {*range(20), 100},
        {50, 107},
        {103},
        {106},
        set(),
    ]
    assert len(stages[1]) == len(ids[2])
    changed = [
        (row.doc_id, row.text, row.n_chars)
        for row in stages[3]
        if (row.doc_id, row.text) not in planted
    ]
    assert changed == [(105, prose(90, 105), len(prose(90, 105)))]
    assert preserves_conflicting_columns(stages[3])


def test_large_data_plans_remove_duplicates_near_duplicates_and_repeated_passages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 20)
    duplicate = prose(100, 500)
    original = prose(200, 501)
    passage = prose(60, 502)
    texts = (
        [duplicate] * 100
        + [f"{original} {n}" for n in range(100)]
        + [f"{prose(80, n)} {passage}" for n in range(100)]
    )

    *_, cleaned, packed = run(spark, tmp_path, enumerate(texts), [(0, 0)])

    expected = {99: duplicate, 100: texts[100], 200: texts[200]} | {
        200 + n: prose(80, n) for n in range(1, 100)
    }
    assert sorted(row[:2] for row in cleaned) == sorted(expected.items())
    assert sorted(row.doc_id for row in packed) == sorted(expected)


def test_packing_stage_preserves_all_tokens(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rows = [
        (1, prose(3_000, 1)),
        (2, prose(40, 2)),
        (2, prose(40, 2)),
        (3, ""),
        (None, "unnamed"),
    ]
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in rows
    }

    packed = corpus_pipeline.packed_sequences(spark, documents(spark, rows), "")

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    assert (
        sum(map(len, sequences.values()))
        == sum(row.length for row in pieces)
        == sum(len(ids[n]) for n, _ in rows)
    )
    for row in pieces:
        packed_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert (
            packed_ids.tolist()
            == ids[row.doc_id][row.start : row.start + row.length].tolist()
        )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == [[]] * 5


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with(first_expr, second_expr):
        def make_stage(text_expr):
            return lambda _, docs, __: docs.selectExpr(
                "doc_id", f"string({text_expr}) AS text"
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("one", make_stage(first_expr)), ("two", make_stage(second_expr))],
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    documents(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    failing_expr = "raise_error('stopped at ' || text)"
    with pytest.raises(Exception, match="stopped at ab"):
        run_with("text || 'b'", failing_expr)
    assert (
        run_with(failing_expr, "text || 'c'")
        == run_with(failing_expr, failing_expr)
        == [(1, "abc")]
    )


@pytest.mark.parametrize("own_size", [None, "1048576"])
def test_run_preserves_session_arrow_batch_size(
    spark, sample_data, monkeypatch, own_size
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    observed_sizes = []
    if own_size:
        session.conf.set(conf_key, own_size)

    def record_batch_size(spark, docs, data_dir):
        observed_sizes.append(spark.conf.get(conf_key))
        return docs.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", record_batch_size)])
    corpus_pipeline.run(session, sample_data)

    assert (
        observed_sizes == [own_size or "4194304"]
        and session.conf.get(conf_key, None) == own_size
    )
