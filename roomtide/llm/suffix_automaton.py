"""Split texts into the fewest phrases (substrings of a sample) using a suffix automaton."""

from dataclasses import dataclass

import numpy as np

# Texts are split into lanes of this many bytes, which are scanned together in one vectorized pass.
LANE_BYTES = 1024


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``sample`` with the online algorithm (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as a sparse transition table that maps ``cells`` to ``targets``.

    Column 0 covers unknown bytes and is followed by one column per byte in ``alphabet``. A state is
    the offset of its row in the flattened table. The leading rows, one per column, are the states
    reached after the first byte of a phrase. An empty cell falls back to one of these states, which
    ends the longest match and starts the next phrase.
    """

    alphabet: np.ndarray
    cells: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        transitions = _build_transitions(sample)
        alphabet = sorted(transitions[0])
        byte_to_column = {byte: index for index, byte in enumerate(alphabet, 1)}
        width = len(alphabet) + 1
        rows = [
            {},
            *(transitions[transitions[0][byte]] for byte in alphabet),
            *transitions,
        ]
        entries = [
            (row_index * width + byte_to_column[byte], (width + target) * width)
            for row_index, row in enumerate(rows)
            for byte, target in row.items()
        ]
        return cls(np.array(alphabet, np.int32), *np.array(entries, np.int32).T.copy())

    def phrase_starts(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of greedy longest matches. Each unknown byte is one phrase."""
        width = len(self.alphabet) + 1
        byte_to_column = np.zeros(256, np.int16)
        byte_to_column[self.alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, self.targets.max() // width + 1
        )
        table[self.cells] = self.targets
        return np.flatnonzero(
            _run_automaton(table, byte_to_column[text]) < width * width
        )


def _run_automaton(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the state after each symbol.

    Each lane is scanned speculatively, assuming it starts at a phrase boundary. It is then
    rescanned from the correct state until the two scans converge, usually within a few symbols.
    """
    count = len(symbols)
    lanes = np.pad(symbols, (0, -count % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
    states = np.empty(lanes.shape, np.int32)
    lane_states = np.zeros(lanes.shape[1], np.int32)
    for step, lane_symbols in enumerate(lanes[:count]):
        lane_states = states[step] = table.take(lane_states + lane_symbols)
    states = states.T.ravel()[:count]

    state_view = memoryview(states)
    table_view = memoryview(table)
    symbol_view = memoryview(symbols)
    for i in range(LANE_BYTES, count, LANE_BYTES):
        while (
            i < count
            and (state := table_view[state_view[i - 1] + symbol_view[i]])
            != state_view[i]
        ):
            state_view[i] = state
            i += 1
    return states
