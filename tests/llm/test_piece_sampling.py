import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from placewise.llm import piece_lattice
from placewise.llm.piece_lattice import PieceLattice
from placewise.llm.piece_sampling import decode_pieces, sample_pieces
from placewise.llm.tokens import resolve_tokenizer_path
from tests.llm.building import documents, prose, table

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(resolve_tokenizer_path(MODEL_FILE), alpha=0.15)


def enumerate_segmentations(text, pieces):
    if not text:
        return [()]
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in pieces]
    return [
        (pieces[prefix], *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :], pieces)
    ]


def test_sample_frequencies_match_segmentation_probabilities(lattice):
    segmentations = enumerate_segmentations(" there is", lattice.pieces)
    weights = np.exp(
        [
            lattice.log_weights[list(segmentation)].sum()
            for segmentation in segmentations
        ]
    )
    sample_counts = Counter(
        map(tuple, lattice.sample(["there is"] * 40_000, np.arange(40_000)).to_pylist())
    )
    assert set(sample_counts) <= set(segmentations) and len(sample_counts) > 50
    assert [
        sample_counts[segmentation] / 40_000 for segmentation in segmentations
    ] == pytest.approx(weights / weights.sum(), abs=0.006)


@settings(deadline=None, max_examples=60, database=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text(" ▁\n\0ae梦😀"), min_size=1, max_size=4
    )
)
def test_arbitrary_text_round_trips(lattice, texts):
    ids = lattice.sample(texts, np.arange(len(texts)))
    assert lattice.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_is_independent_of_other_rows_in_batch(lattice):
    texts = [prose(40, n) for n in range(5)]
    keys = np.arange(5)
    assert (
        lattice.sample(texts, keys).to_pylist()[3]
        == lattice.sample(texts[3:4], keys[3:4]).to_pylist()[0]
    )


def test_sequential_sampling_matches_vectorized_sampling(lattice, monkeypatch):
    texts = ["a" * 150, prose(30, 1).replace(" ", ""), "é梦😀 ▁  x", prose(200, 2)]
    keys = np.arange(4)
    vectorized_ids = lattice.sample(texts, keys)
    monkeypatch.setattr(piece_lattice, "LONGEST_UNIT_IN_STEP", 0)
    assert lattice.sample(texts, keys) == vectorized_ids


def test_million_characters_without_whitespace_round_trip_quickly(lattice):
    text = "a" * 1_000_000
    start_time = time.process_time()
    assert lattice.decode(lattice.sample([text], np.arange(1))).to_pylist() == [
        text.encode()
    ]
    assert time.process_time() - start_time < 10


def test_rows_round_trip_and_are_deterministic_per_id_and_seed(spark):
    path = resolve_tokenizer_path(MODEL_FILE)
    text = prose(300, 0)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, "  a▁b\t😀 "),
        (6, prose(50_000, 1)),
    ]
    rows.append((7, "a" * 3_000))
    encoded = sample_pieces(documents(spark, rows), path)

    decoded = decode_pieces(encoded, path).collect()

    assert [(row.doc_id, row.text) for row in decoded] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    processor = SentencePieceProcessor(model_file=path)
    assert all(
        row.lossless
        and row.n_pieces == len(row.ids)
        and processor.decode(row.ids) == row.text
        for row in decoded
    )
    assert decoded[0].ids == decoded[1].ids != decoded[2].ids
    assert (
        sample_pieces(documents(spark, rows[:1]), path, seed=1).first().ids
        != decoded[0].ids
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark):
    ids = table(spark, [(None,), ([None],), ([1, 2],), ([3 + 0xC3],)], "ids array<int>")
    decoded = decode_pieces(ids, resolve_tokenizer_path(MODEL_FILE)).collect()
    assert [row.text for row in decoded] == [
        None,
        None,
        "",
        "\N{REPLACEMENT CHARACTER}",
    ]
