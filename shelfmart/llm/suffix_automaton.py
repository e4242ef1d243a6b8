"""Build the suffix automaton of a sample text and use it to greedily parse other texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfmart.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges

LANE_BYTES = 512


@dataclass(frozen=True)
class Lanes:
    """Texts split into chunks (lanes) of at most :data:`LANE_BYTES` for vectorized parsing.

    Row t of ``steps`` holds byte t of each lane. Lanes are sorted by descending length, and only
    the first ``running[t]`` lanes are still active at step t.
    """

    steps: np.ndarray
    running: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def of(cls, data: np.ndarray, lengths: np.ndarray) -> Lanes:
        """Split concatenated texts into lanes. Each text is split independently of the others."""
        lane_counts = -(-lengths // LANE_BYTES)
        text_idx = parent_indices(lane_counts)
        offsets = LANE_BYTES * concat_ranges(0, lane_counts)
        sizes = np.minimum(lengths[text_idx] - offsets, LANE_BYTES)
        order = np.argsort(-sizes, kind="stable")
        starts = (lengths_to_bounds(lengths)[text_idx] + offsets)[order]
        padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
        lanes = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        return cls(
            np.ascontiguousarray(lanes.T), active_counts, text_idx[order], len(lengths)
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 correspond to the substrings of a text.

    A text of n bytes needs fewer than 2n states and 3n edges (Blumer et al., 1985). ``edges`` has
    one (state, byte, next state) row per transition.
    """

    edges: np.ndarray
    text_bytes: int

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton byte by byte, in linear time."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3), len(text))

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each text against the sample.

        A byte missing from the sample counts as its own phrase. Phrases never cross lanes.
        """
        table, byte_to_col, dead_offset = self._table()
        state = np.full(len(lanes.text), dead_offset, np.int32)
        phrase_counts = np.zeros(len(lanes.text), np.int32)
        for step_bytes, num_active in zip(lanes.steps, lanes.running):
            transition = table.take(
                state[:num_active] + byte_to_col.take(step_bytes[:num_active])
            )
            phrase_counts[:num_active] += transition & 1
            state = transition >> 1
        return np.bincount(lanes.text, phrase_counts, lanes.texts)

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the flat transition table, the byte-to-column map and the dead state's row offset.

        Each entry is twice the offset of the next row, plus one if it starts a new phrase.
        """
        source, byte, target = self.edges.T
        in_alphabet = np.bincount(byte, minlength=256) > 0
        byte_to_col = (np.cumsum(in_alphabet) * in_alphabet).astype(np.int32)
        width = int(in_alphabet.sum()) + 1
        dead_state = int(target.max(initial=0)) + 1
        restart_states = np.full(width, dead_state, np.int32)
        restart_states[byte_to_col[byte[source == 0]]] = target[source == 0]
        table = np.tile(2 * width * restart_states + 1, dead_state + 1)
        table[width * source + byte_to_col[byte]] = 2 * width * target
        return table, byte_to_col, width * dead_state
