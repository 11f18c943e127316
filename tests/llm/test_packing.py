from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from placewise.llm.packing import pack_best_two_fit, pack_pieces, assemble_sequences
from placewise.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.building import documents, preserves_conflicting_columns, prose, table


def pack_into_bins(lengths, capacity):
    patterns = pack_best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements(), reverse=True)
        for pattern, num_bins in patterns
        for _ in range(num_bins)
    ]


def reference_pack(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(items[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(remaining, 2)
            if items[-1] < a + b <= swap_capacity
        ]
        if pairs and len(items) > 1:
            remaining = sorted([*remaining, items.pop()], reverse=True)
            for length in max(pairs)[1:]:
                items.append(length)
                remaining.remove(length)
        bins.append(sorted(items, reverse=True))
    return bins


def test_histogram_packing_matches_per_item_reference():
    for rng in map(np.random.default_rng, range(200)):
        lengths = rng.integers(rng.integers(1, 8), rng.integers(9, 32), 70).tolist()
        assert pack_into_bins(lengths, 30) == reference_pack(lengths, 30)


def test_pack_pieces_matches_reference_and_overwrites_existing_assignments(spark):
    lengths = np.random.default_rng(0).integers(3, 18, 90).tolist()
    rows = [(n, 0, length, "old", "old") for n, length in enumerate(lengths)]
    pieces = table(
        spark,
        rows,
        "doc_id bigint, piece int, length int, offset string, sequence_id string",
    )
    bins = {}
    for row in pack_pieces(pieces, 30).orderBy("sequence_id", "offset").collect():
        bins.setdefault(row.sequence_id, []).append(row.length)
    assert list(bins.values()) == reference_pack(lengths, 30)


def test_one_for_two_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]
    assert pack_into_bins([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@pytest.mark.parametrize("seed", range(3))
def test_packs_all_items_with_minimal_waste(seed):
    lengths = (
        np.random.default_rng(seed).lognormal(4.5, 1, 5_000).astype(int).clip(1, 512)
    )
    bins = pack_into_bins(lengths, 512)
    assert Counter(length for items in bins for length in items) == Counter(
        lengths.tolist()
    )
    assert max(map(sum, bins)) <= 512 and len(bins) <= 1.002 * lengths.sum() / 512 + 1


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequence_token_ids_match_tokenizer_output(spark, vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    edge_case_text = "It's  ÉTÉ, İ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x\x1cy 12... <|endoftext|> 梦?!\n"
    texts = dict(
        enumerate(
            [
                None,
                "",
                edge_case_text,
                prose(20_000, 0),
                *(prose(n, n) for n in range(25)),
            ]
        )
    )

    packed = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts.items()), resolve_tokenizer_path(vocabulary), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }

    ids_by_doc = defaultdict(list)
    for row in sorted(packed.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) == 64 * row.piece
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    for doc_id, text in texts.items():
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert max(map(len, sequences.values())) <= 64


def test_handles_duplicate_null_id_and_empty_pieces(spark):
    rows = [(1, 0, 3), (1, 0, 3), (None, None, 4), (2, 0, 0), (3, 0, None)]
    actual = pack_pieces(
        table(spark, rows, "doc_id bigint, piece int, length bigint"), 10
    ).collect()
    assignments = Counter((row.doc_id, row.sequence_id, row.offset) for row in actual)
    assert assignments == Counter(
        [(None, 0, 0), (1, 0, 4), (1, 0, 7), (2, None, None), (3, None, None)]
    )
    assert preserves_conflicting_columns(actual)


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="longer than"):
        pack_pieces(
            table(spark, [(1, 0, 11)], "doc_id bigint, piece int, length bigint"), 10
        )
