"""A minimal acyclic finite-state transducer (FST) that maps a term's bytes to its rank in the sorted vocabulary.

Terms share prefixes, as in a trie, and also suffixes. An arc's output is the number of terms skipped by taking
that arc, so the outputs along a term's path sum to its rank (Daciuk, Mihov, Watson and Watson,
"Incremental construction of minimal acyclic finite-state automata", 2000).
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from placewise.llm.words import to_byte_buffer

NOT_FOUND = -1

# With this many active terms or fewer, a vectorized step costs more than advancing each term individually.
_SMALL_TERM_COUNT = 16
_ARC_SENTINEL = 2**62


@dataclass(frozen=True)
class Transducer:
    """`arcs` holds sorted `256 * state + byte` keys, parallel to `targets` and `outputs`. The start state is last."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    accepting: np.ndarray

    SCHEMA = "arcs array<bigint>, targets array<int>, outputs array<int>, accepting array<boolean>"

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build a transducer in one pass over distinct, non-empty terms in ascending order.

        Only the path of the latest term is mutable. The suffix it does not share with the next term is frozen in
        reverse order, replacing each state with an equivalent registered state if one exists.
        """
        arcs = array("q")
        targets = array("i")
        outputs = array("i")
        accepting = []
        state_ids, term_counts = {}, []
        # A state is a tuple of its accepting flag followed by the byte and target of each arc.
        path, previous_term = [(False,)], b""

        def register_state(state: tuple) -> int:
            if (state_id := state_ids.setdefault(state, len(state_ids))) == len(
                accepting
            ):
                term_count = int(state[0])
                for byte, target in zip(state[1::2], state[2::2]):
                    arcs.append(256 * state_id + byte)
                    targets.append(target)
                    outputs.append(term_count)
                    term_count += term_counts[target]
                accepting.append(state[0])
                term_counts.append(term_count)
            return state_id

        def freeze_suffix(depth: int) -> None:
            for byte in reversed(previous_term[depth:]):
                target = register_state(path.pop())
                path[-1] += (byte, target)

        for term in terms:
            if term <= previous_term:
                raise ValueError(
                    "Terms must be non-empty, distinct and in ascending order."
                )
            prefix_length = len(commonprefix((previous_term, term)))
            freeze_suffix(prefix_length)
            path += [(False,)] * (len(term) - prefix_length - 1) + [(True,)]
            previous_term = term
        freeze_suffix(0)
        register_state(path.pop())
        arcs.append(_ARC_SENTINEL)
        return cls(
            np.array(arcs), np.array(targets), np.array(outputs), np.array(accepting)
        )

    def ranks(self, terms: pa.Array) -> np.ndarray:
        """Return each term's 0-based rank, or `NOT_FOUND`. The lookup is vectorized across terms, one byte per step."""
        data, offsets = to_byte_buffer(terms)
        result, rows = np.full(len(terms), NOT_FOUND), np.arange(len(terms))
        states, ranks, positions = (
            np.full(len(terms), len(self.accepting) - 1),
            np.zeros(len(terms), np.int64),
            offsets[:-1],
        )
        data = np.append(data, np.uint8(0))
        ends = offsets[1:]
        while len(rows) > _SMALL_TERM_COUNT:
            has_ended = positions == ends[rows]
            is_match = has_ended & self.accepting[states]
            result[rows[is_match]] = ranks[is_match]
            arc_keys = 256 * states.astype(np.int64) + data[positions]
            arc_indices = self.arcs.searchsorted(arc_keys)
            is_active = ~has_ended & (self.arcs[arc_indices] == arc_keys)
            rows, arc_indices, positions = (
                rows[is_active],
                arc_indices[is_active],
                positions[is_active] + 1,
            )
            states, ranks = (
                self.targets[arc_indices],
                ranks[is_active] + self.outputs[arc_indices],
            )
        for row, state, rank, start in zip(
            *(values.tolist() for values in (rows, states, ranks, positions))
        ):
            result[row] = self._finish(state, rank, data[start : ends[row]].tobytes())
        return result

    def _finish(self, state: int, rank: int, suffix: bytes) -> int:
        arcs, targets, outputs = map(
            memoryview, (self.arcs, self.targets, self.outputs)
        )
        for byte in suffix:
            arc_index = bisect_left(arcs, arc_key := 256 * state + byte)
            if arcs[arc_index] != arc_key:
                return NOT_FOUND
            state = targets[arc_index]
            rank = rank + outputs[arc_index]
        return rank if self.accepting[state] else NOT_FOUND
