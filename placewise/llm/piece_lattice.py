"""Sample text segmentations from the lattice of a SentencePiece vocabulary (Kudo, 2018).

Uses forward-filtering backward-sampling. A segmentation's weight is the product of its piece weights. The forward
pass sums the weights of all paths to each position. The backward pass samples each piece in proportion to its
weight times the forward score at its start, which yields exact samples of whole segmentations.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import exp, inf, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from placewise.llm.hashing import GOLDEN_RATIO_64, to_code_points, splitmix64

SPACE_MARK = "▁"
# Longer units are too rare to benefit from vectorizing across units, so they are sampled individually.
LONGEST_UNIT_IN_STEP = 200

_DEAD, _ROOT = 0, 1
_NO_PIECE, _AS_BYTES = -2, -1
_POSITIONS_PER_BATCH = 2**15


class PieceLattice:
    """A vocabulary trie over a compact alphabet, with each piece's probability raised to the power `alpha`.

    Texts are not normalized. Out-of-vocabulary characters, including a literal `SPACE_MARK`, use byte fallback,
    so encoding is lossless.
    """

    def __init__(self, model_path: str, alpha: float):
        model = SentencePieceProcessor(model_file=model_path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids
        }
        self.log_weights = np.zeros(len(model))
        self.log_weights[normal_ids] = alpha * _to_log_probabilities(
            np.array(model.get_score(normal_ids))
        )

        bytes_by_id = {i: piece.encode() for piece, i in self.pieces.items()}
        bytes_by_id.update(
            {i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())}
        )
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(len(model))], pa.binary()
        )
        self._build_trie()

    def sample(self, texts: Sequence[str], keys: np.ndarray) -> pa.ListArray:
        """Sample a segmentation of each text, with the usual space prefix. Deterministic given the text and its key."""
        prefixed_texts = [text and f" {text}" for text in texts]
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        code_points = to_code_points("".join(prefixed_texts))
        ids_by_end = np.full(len(code_points), _NO_PIECE, np.int32)
        if len(code_points):
            self._draw(
                self._symbols.take(code_points, mode="clip"),
                text_offsets,
                keys,
                ids_by_end,
            )

        positions = np.flatnonzero(ids_by_end != _NO_PIECE)
        ids = ids_by_end[positions]
        offsets = np.searchsorted(positions, text_offsets)
        oov_indices = np.flatnonzero(ids == _AS_BYTES)
        oov_chars = code_points[positions[oov_indices]]
        extra_byte_indices = np.repeat(
            oov_indices, np.searchsorted([0x80, 0x800, 0x10000], oov_chars, "right")
        )
        ids = np.insert(ids, extra_byte_indices, _AS_BYTES)
        oov_bytes = oov_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _AS_BYTES] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            (offsets + np.searchsorted(extra_byte_indices, offsets)).astype(np.int32),
            ids,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes and strip the space prefix. Control ids produce no output."""
        offsets = np.append(
            0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()), mask=ids.is_null()
        )
        decoded = pc.binary_join(piece_bytes, pa.scalar(b"", pa.binary())).to_pylist()
        return pa.array(
            [text and text.removeprefix(b" ") for text in decoded], pa.binary()
        )

    def _build_trie(self) -> None:
        # Only characters in multi-character pieces can join a neighbour. Indexing them first keeps `_tied` small.
        joinable = sorted(
            {
                character
                for piece in self.pieces
                if len(piece) > 1
                for character in piece
            }
        )
        alphabet = [
            *joinable,
            *sorted(
                {piece for piece in self.pieces if len(piece) == 1} - set(joinable)
            ),
        ]
        char_index = {character: i for i, character in enumerate(alphabet)}
        self._radix = len(alphabet) + 1
        self._symbols = np.full(
            ord(max(alphabet)) + 2, len(alphabet), np.min_scalar_type(len(alphabet))
        )
        self._symbols[to_code_points("".join(alphabet))] = range(len(alphabet))
        self._tied = np.zeros((len(joinable) + 1,) * 2, bool)

        children, piece_id_by_node = {}, {}
        for piece, i in self.pieces.items():
            node = _ROOT
            for character in piece:
                node = children.setdefault(
                    node * self._radix + char_index[character], len(children) + 2
                )
            piece_id_by_node[node] = i
        for left, right in {pair for piece in self.pieces for pair in pairwise(piece)}:
            self._tied[char_index[left], char_index[right]] = True
        self._edges = pd.Index(list(children))
        self._node_ids = np.full(len(children) + 2, _AS_BYTES, np.int32)
        self._node_ids[list(piece_id_by_node)] = list(piece_id_by_node.values())
        self._node_weights = np.where(
            self._node_ids >= 0, self.log_weights[self._node_ids], -np.inf
        )

    def _units(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into independent units and return their starts, lengths and dictionary codes.

        Every segmentation has a boundary between two characters that are not adjacent in any piece. Splitting there
        gives units, mostly words, and the forward pass only needs to run once per distinct unit.
        """
        char_classes = np.minimum(symbols, len(self._tied) - 1)
        is_boundary = np.concatenate(
            [[True], ~self._tied[char_classes[:-1], char_classes[1:]], [True]]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        units = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return (
            boundaries[:-1],
            np.diff(boundaries),
            units.dictionary_encode().indices.to_numpy(),
        )

    def _draw(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        keys: np.ndarray,
        ids_by_end: np.ndarray,
    ) -> None:
        """Backward-sample all units, writing each sampled piece's id to `ids_by_end` at its last position."""
        starts, lengths, unit_codes = self._units(symbols, text_offsets)
        # Each row has its own random stream, with one value per position in its text.
        streams = (
            splitmix64(keys.view(np.uint64))
            - text_offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        )
        streams = np.repeat(streams, np.diff(np.searchsorted(starts, text_offsets)))
        is_long = lengths > LONGEST_UNIT_IN_STEP
        self._draw_in_step(
            symbols,
            (starts, np.where(is_long, 1, lengths), unit_codes, streams),
            ids_by_end,
        )
        for start, end, stream in zip(
            starts[is_long], (starts + lengths)[is_long], streams[is_long]
        ):
            ids_by_end[start:end] = self._draw_alone(
                symbols[start:end],
                _deterministic_uniform(stream, np.arange(start, end)),
            )

    def _draw_alone(self, symbols: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one unit and return the piece id ending at each position. Matching is vectorized across positions."""
        nodes_by_length = []
        parents = np.full(len(symbols), _ROOT)
        while parents.any():
            edges = self._edges.get_indexer(parents * self._radix + symbols)
            nodes_by_length.append(
                np.where(edges >= 0, edges + 2, _DEAD).astype(np.int32)
            )
            parents = np.append(_DEAD, nodes_by_length[-1][:-1])

        forward_scores = np.append(0.0, np.full(len(symbols), -inf))
        lengths = np.empty(len(symbols), np.int64)
        for offset in range(0, len(symbols), _POSITIONS_PER_BATCH):
            batch = slice(offset, offset + _POSITIONS_PER_BATCH)
            weights = self._node_weights.take(
                np.column_stack([nodes[batch] for nodes in nodes_by_length])
            )
            np.maximum(weights[:, 0], self.log_weights.min(), out=weights[:, 0])
            last_pos, depth = np.nonzero(weights > -inf)
            starts = offset + last_pos - depth
            ends = offset + last_pos + 1
            _accumulate_forward_scores(
                memoryview(forward_scores),
                starts.tolist(),
                ends.tolist(),
                weights[last_pos, depth].tolist(),
            )
            weights[last_pos, depth] += forward_scores[starts] - forward_scores[ends]
            cdf = np.exp(weights).cumsum(axis=1)
            lengths[batch] = 1 + (cdf <= uniforms[batch, None] * cdf[:, -1:]).sum(
                axis=1
            )

        piece_ends = [len(symbols) - 1]
        lengths_view = memoryview(lengths)
        while (prev_end := piece_ends[-1] - lengths_view[piece_ends[-1]]) >= 0:
            piece_ends.append(prev_end)
        ids = np.full(len(symbols), _NO_PIECE, np.int32)
        piece_ends = np.array(piece_ends)
        for length, nodes in enumerate(nodes_by_length, 1):
            matching_ends = piece_ends[lengths[piece_ends] == length]
            ids[matching_ends] = self._node_ids.take(nodes[matching_ends])
        return ids

    def _draw_in_step(
        self, symbols: np.ndarray, units: tuple[np.ndarray, ...], ids_by_end: np.ndarray
    ) -> None:
        starts, lengths, unit_codes, streams = units
        distinct_units = np.empty(unit_codes.max() + 1, np.int64)
        distinct_units[unit_codes] = np.arange(len(unit_codes))
        longest_first = np.argsort(-lengths[distinct_units])
        distinct_units = distinct_units[longest_first]
        position_offsets, cdf, nodes = self._filter(
            symbols, starts[distinct_units], lengths[distinct_units]
        )

        unit_ranks = np.argsort(longest_first)[unit_codes]
        last_pos = lengths - 1
        while len(last_pos):
            cells = position_offsets[last_pos] + unit_ranks
            positions = starts + last_pos
            uniforms = _deterministic_uniform(streams, positions)
            depth = np.zeros(len(last_pos), np.int64)
            pending = np.flatnonzero(cdf[0].take(cells) <= uniforms)
            for cdf_row in cdf[1:]:
                if not len(pending):
                    break
                depth[pending] += 1
                pending = pending[cdf_row.take(cells[pending]) <= uniforms[pending]]
            ids_by_end[positions] = self._node_ids.take(nodes[depth, cells])
            last_pos = last_pos - depth - 1
            active = np.flatnonzero(last_pos >= 0)
            starts = starts[active]
            unit_ranks = unit_ranks[active]
            streams = streams[active]
            last_pos = last_pos[active]

    def _filter(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, vectorized across units sorted by descending length.

        Position p of unit u maps to cell `position_offsets[p] + u`. Row n of `cdf` and `nodes` describes the piece of
        n + 1 characters ending there: the probability of sampling it or a shorter piece, and its trie node.
        """
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        position_offsets = np.cumsum(active_counts) - active_counts
        shape = (min(max(map(len, self.pieces)), lengths[0]), lengths.sum())
        cdf = np.empty(shape, np.float32)
        nodes = np.empty(shape, np.int32)
        matches = np.empty((0, len(lengths)), np.int64)
        forward_scores = np.zeros((1, len(lengths)))
        for position, (offset, n_active) in enumerate(
            zip(position_offsets.tolist(), active_counts.tolist())
        ):
            parents = np.vstack([np.full(n_active, _ROOT), matches[:, :n_active]])
            depth, unit = np.nonzero(parents)
            edges = self._edges.get_indexer(
                parents[depth, unit] * self._radix + symbols[starts[unit] + position]
            )
            depth = depth[edges >= 0]
            unit = unit[edges >= 0]
            edges = edges[edges >= 0]
            matches = np.full((depth.max(initial=0) + 1, n_active), _DEAD)
            matches[depth, unit] = edges + 2

            weights = self._node_weights.take(matches)
            np.maximum(weights[0], self.log_weights.min(), out=weights[0])
            forward_scores = forward_scores[: len(matches), :n_active]
            weights += forward_scores
            max_weight = weights.max(axis=0)
            cum_weights = np.exp((weights - max_weight).astype(np.float32))
            for shorter, longer in pairwise(cum_weights):
                longer += shorter
            cdf[: len(matches), offset : offset + n_active] = (
                cum_weights / cum_weights[-1]
            )
            nodes[: len(matches), offset : offset + n_active] = matches
            forward_scores = np.vstack(
                [max_weight + np.log(cum_weights[-1]), forward_scores]
            )
        return position_offsets, cdf, nodes


def _deterministic_uniform(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (
        splitmix64(streams + positions.view(np.uint64) * GOLDEN_RATIO_64)
        >> np.uint64(40)
    ).astype(np.float32) / 2**24


def _accumulate_forward_scores(
    forward_scores: memoryview, starts: list[int], ends: list[int], weights: list[float]
) -> None:
    """Update the forward score at each piece's end in place, using log-sum-exp. Pieces must be sorted by end."""
    for start, end, weight in zip(starts, ends, weights):
        new = forward_scores[start] + weight
        old = forward_scores[end]
        forward_scores[end] = (
            new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are only ranks, so derive log probabilities from Zipf's law."""
    if np.exp(scores).sum() < 1.01 and not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())
