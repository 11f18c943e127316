import hashlib
import random
import time
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placewise.llm import queries, token_alignment, tokenizer_pairs
from placewise.llm.token_alignment import (
    align_tokens,
    project_token_values,
    explode_group_spans,
    groups_digest,
    count_token_links,
    add_link_support,
    find_shared_boundaries,
)
from placewise.llm.tokenizer_pairs import TokenizerPair
from placewise.llm.tokens import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.building import documents, prose

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
# Synthetic texts covering cases that tokenizers handle differently.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "trailing ",
    "  two  spaces\n\n \tand\r\nlines  ",
    "special <|endoftext|> <s> </s> <unk> <0x41> strings",
    "the piece mark ▁ itself",
    "日本語のテキスト 🌍 ǅ ﬁ \x00 \x7f",
    "voilà a \N{NO-BREAK SPACE} \N{NO-BREAK SPACE} \N{NO-BREAK SPACE} b",
    "It's 1234567, isn't it?!",
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(resolve_tokenizer_path(A_FILE), resolve_tokenizer_path(B_FILE))


@pytest.fixture(scope="module")
def plain_tokens():
    """Return a reference function that encodes a full text with each library into `(id, start, end)` tokens."""
    a = Tokenizer.from_file(resolve_tokenizer_path(A_FILE))
    b = SentencePieceProcessor(model_file=resolve_tokenizer_path(B_FILE))
    a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        text = b.id_to_piece(token_id)
        return (
            bytes([int(text[1:-1], 16)])
            if b.is_byte(token_id)
            else text.replace("▁", " ").encode()
        )

    def add_offsets(ids, sizes):
        return [
            (token, *span)
            for token, span in zip(ids, pairwise(accumulate(sizes, initial=0)))
        ]

    def tokenize(text):
        if (
            not text
            or b"".join(map(piece_to_bytes, b_ids := b.encode(text)))
            != f" {text}".encode()
        ):
            return [], []
        a_encoding = a.encode(f" {text}", add_special_tokens=False)
        return add_offsets(a_encoding.ids, map(len, a_encoding.tokens)), add_offsets(
            b_ids, (len(piece_to_bytes(token_id)) for token_id in b_ids)
        )

    return tokenize


def reference_summaries(rows, plain_tokens):
    alignments = []
    for doc_id, text in rows:
        a, b = plain_tokens(text)
        tokens_by_byte = [
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        ]
        links = [(x[0], y[0]) for x, y in set(zip(*tokens_by_byte))]
        boundaries = sorted({0} | {end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(
                ",".join(str(token[0]) for token in dict.fromkeys(side[start:end]))
                for side in tokens_by_byte
            )
            for start, end in pairwise(boundaries)
        ]
        alignments.append((doc_id, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *id_and_sizes,
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for *id_and_sizes, groups, links in alignments
    ]


def compute_summaries(docs, tokenizers):
    aligned = align_tokens(docs, tokenizers)
    support_df = add_link_support(
        aligned, count_token_links(aligned, tokenizers), tokenizers
    )
    support_df = support_df.withColumn("digest", groups_digest())
    size_exprs = "size(a_ids)", "size(b_ids)", "size(b_sizes)"
    return support_df.selectExpr(
        "doc_id", *size_exprs, "n_links", "n_best", "count_sum", "digest"
    )


@pytest.mark.parametrize("broadcast_pairs", [2_000_000, 300, 0])
def test_edge_cases_and_duplicates_match_reference_at_any_broadcast_limit(
    spark, monkeypatch, tokenizers, plain_tokens, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(prose(60, seed % 12) for seed in range(20))])
    )
    rows += [rows[-1], (None, "no id"), (None, "no id either")]
    actual = compute_summaries(
        documents(spark, rows).repartition(3), tokenizers
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_summaries(rows, plain_tokens)
    )


def test_sample_data_matches_reference(spark, sample_data, plain_tokens):
    rows = zip(
        *pq.read_table(f"{sample_data}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert collect_sorted_rows(
        queries.tokenizer_alignments(spark, sample_data)
    ) == sorted(reference_summaries(rows, plain_tokens))


def test_pairs_tied_on_document_count_are_all_marked_best(spark, tokenizers):
    # Tokenizer A encodes the space and both digits as one token; B uses three.
    aligned = align_tokens(documents(spark, [(1, "12"), (2, "12 12")]), tokenizers)
    assert collect_sorted_rows(aligned, "a_sizes", "b_sizes") == [
        ((1,), (3,)),
        ((1, 1), (3, 3)),
    ]
    assert (
        collect_sorted_rows(
            count_token_links(aligned, tokenizers), "documents", "is_best"
        )
        == [(2, True)] * 3
    )


def test_link_support_from_another_corpus_overwrites_only_output_columns(
    spark, tokenizers
):
    counts = count_token_links(
        align_tokens(documents(spark, [(1, "the"), (2, "the")]), tokenizers), tokenizers
    )
    aligned = align_tokens(documents(spark, [(3, "the end")]), tokenizers)
    support_df = add_link_support(
        aligned.selectExpr("*", "'old' AS n_best", "7 AS key", "8 AS row"),
        counts,
        tokenizers,
    )
    assert collect_sorted_rows(
        support_df, "n_links", "n_best", "count_sum", "key", "row"
    ) == [(2, 1, 2, 7, 8)]


def test_group_spans_split_text_at_shared_boundaries(spark, tokenizers, plain_tokens):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(300, 1)]),
        (9, EDGE_CASE_TEXTS[9]),
        (None, "no id"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        sides = plain_tokens(text)
        boundaries = sorted(
            {0} | set.intersection(*({end for *_, end in side} for side in sides))
        )
        for group, (start, end) in enumerate(pairwise(boundaries)):
            ids = (
                tuple(token for token, offset, _ in side if start <= offset < end)
                for side in sides
            )
            expected[
                doc_id, group, start, end, f" {text}".encode()[start:end], *ids
            ] += 1

    actual = explode_group_spans(
        align_tokens(documents(spark, rows).coalesce(2), tokenizers), tokenizers
    ).collect()

    assert (
        Counter(
            (*row[:4], bytes(row.spelling), tuple(row.a_ids), tuple(row.b_ids))
            for row in actual
        )
        == expected
    )
    assert explode_group_spans(
        align_tokens(documents(spark, rows[:2]), tokenizers), tokenizers
    ).isEmpty()


def test_projected_values_match_bytewise_reference(spark, tokenizers, plain_tokens):
    texts = [*EDGE_CASE_TEXTS, prose(5_000, 1)]
    aligned = align_tokens(documents(spark, enumerate(texts)).coalesce(2), tokenizers)
    projected_cols = (
        project_token_values(F.col("a_ids"), tokenizers, additive)
        for additive in (False, True)
    )
    for doc_id, means, sums in aligned.select("doc_id", *projected_cols).collect():
        a, b = plain_tokens(texts[doc_id])
        values_by_byte = np.array(
            [
                (token, token / (end - start))
                for token, start, end in a
                for _ in range(start, end)
            ]
        )
        assert means == approx(
            [values_by_byte[start:end, 0].mean() for _, start, end in b]
        )
        assert sums == approx(
            [values_by_byte[start:end, 1].sum() for _, start, end in b]
        )


def test_missing_value_nulls_overlapping_tokens_and_length_mismatch_nulls_row(
    spark, tokenizers
):
    # Tokenizer A encodes each space and the two digits after it as one token; B uses three.
    aligned = align_tokens(
        documents(spark, [(n, "12 12") for n in range(4)]).coalesce(1), tokenizers
    )
    values = F.expr(
        "array(array(NULL, 1D), array(1D), NULL, array(3D, double('nan')))[int(doc_id)]"
    )
    actual = [
        projected
        for (projected,) in aligned.select(
            project_token_values(values, tokenizers)
        ).collect()
    ]
    assert actual == [[None] * 3 + [1] * 3, None, None, [3] * 3 + [None] * 3]


def test_handles_empty_table_and_null_text(spark, tokenizers):
    assert compute_summaries(documents(spark, []), tokenizers).isEmpty()
    assert collect_sorted_rows(
        compute_summaries(documents(spark, [(1, None)]), tokenizers)
    ) == [(1, 0, 0, 0, 0, 0, 0, "")]


@given(
    st.lists(st.text(" \n\t\r\xa0\x85 à.'se1日▁", max_size=14), min_size=1, max_size=4)
)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, plain_tokens, texts):
    expected = [
        tuple([token[0] for token in side] for side in plain_tokens(text))
        for text in texts
    ]
    assert (
        list(zip(*(side.to_pylist() for side in tokenizers.encode(pa.array(texts)))))
        == expected
    )


def test_full_word_cache_does_not_change_token_ids(
    monkeypatch, tokenizers, plain_tokens
):
    monkeypatch.setattr(tokenizer_pairs, "CACHED_WORDS", 50)
    for text in (prose(40, 1), prose(80, 1), prose(80, 2)):
        assert tokenizers.encode(pa.array([text]))[1].to_pylist() == [
            [token[0] for token in plain_tokens(text)[1]]
        ]


@given(st.sets(st.integers(1, 79)), st.sets(st.integers(1, 79)))
def test_shared_boundaries_match_set_intersection(a, b):
    a_ends, b_ends = (np.array(sorted(ends | {0, 40, 80})) for ends in (a, b))
    boundary_indices = find_shared_boundaries(
        a_ends, b_ends, a_ends.searchsorted([0, 40, 40, 80])
    )
    assert a_ends[boundary_indices].tolist() == sorted(a & b | {0, 40, 80})


def test_million_tokens_without_shared_boundary_form_one_group_quickly():
    a_ends = np.arange(0, 2_000_001, 2)
    start_time = time.process_time()
    b_ends = np.concatenate([[0], a_ends[1:] - 1, a_ends[-1:]])
    assert find_shared_boundaries(
        a_ends, b_ends, np.array([0, 1_000_000])
    ).tolist() == [0, 1_000_000]
    assert time.process_time() - start_time < 5


def test_aligns_long_texts_without_truncation(spark, tokenizers, plain_tokens):
    rows = [
        (1, prose(60_000, 1)),
        (2, "".join(random.Random(0).choices("acgt", k=100_000))),
    ]
    assert collect_sorted_rows(
        compute_summaries(documents(spark, rows), tokenizers)
    ) == reference_summaries(rows, plain_tokens)
