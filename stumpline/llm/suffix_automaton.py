"""Split texts into the minimum number of phrases that are substrings of a sample text."""

from dataclasses import dataclass

import numpy as np

from stumpline.llm.batches import sizes_to_offsets

# Terminates each text in a concatenated stream. It must not occur in a sample.
SEPARATOR = "\n"

_SEPARATOR_SYMBOL = 0
_UNKNOWN_SYMBOL = 1
_NO_SYMBOL = 255
_LANE_BYTES = 1024


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that recognises exactly the substrings of a sample (Blumer, 1985).

    State 0 is the start state. The columns of ``edges`` are source state, byte and target state.
    """

    sample_bytes: int
    states: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton one byte at a time, in linear time."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last_state = 0
        for byte in sample:
            state, last_state = last_state, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last_state] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last_state] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (source, *edge)
            for source, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(
            len(sample), len(transitions), np.array(edges, np.int32).reshape(-1, 3)
        )


class PhraseParser:
    """Greedy longest-match parser that starts a new phrase when the automaton has no transition.

    The transition table has a row per state and a column per symbol. Each entry is twice the next
    row's offset, plus 1 if the symbol starts a phrase. Most states have a single edge, so the table
    is compressed by overlapping rows (row displacement). An entry is valid only for the symbol
    stored at the same index in ``reads``; any other symbol falls back to ``restart``.
    """

    def __init__(self, automaton: SuffixAutomaton):
        source, byte, target = automaton.edges.T
        alphabet = np.unique(byte)
        self.symbols = np.full(256, _UNKNOWN_SYMBOL, np.uint8)
        self.symbols[ord(SEPARATOR)] = _SEPARATOR_SYMBOL
        self.symbols[alphabet] = np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        symbol = self.symbols[byte]

        row_offsets = _compute_row_offsets(automaton.states, source, symbol, width)
        cells = row_offsets[source] + symbol
        entries = 2 * row_offsets[target] + (source == 0)
        self.table = np.zeros(row_offsets.max() + width, np.int32)
        self.reads = np.full(len(self.table), _NO_SYMBOL, np.uint8)
        self.table[cells], self.reads[cells] = entries, symbol

        self.restart = np.full(width, 2 * row_offsets[0] + 1, np.int32)
        self.restart[_SEPARATOR_SYMBOL] = 2 * row_offsets[0]
        self.restart[symbol[source == 0]] = entries[source == 0]

    def phrase_counts(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each separator-terminated text of a stream."""
        symbols = self.symbols.take(np.pad(stream, (0, -len(stream) % _LANE_BYTES)))
        entries = self._follow_in_lanes(symbols)[: len(stream)]
        self._mend_seams(memoryview(symbols), memoryview(entries))
        return np.add.reduceat(entries & 1, offsets[:-1], dtype=np.int32)

    def _follow_in_lanes(self, symbols: np.ndarray) -> np.ndarray:
        """Speculatively parse fixed-size chunks (lanes) in lockstep, each from the start state."""
        symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        entries = np.empty(symbols_by_step.shape, np.int32)
        current = np.full(symbols_by_step.shape[1], self.restart[_SEPARATOR_SYMBOL])
        for step, step_symbols in enumerate(symbols_by_step):
            cells = np.add(current >> 1, step_symbols, dtype=np.intp)
            on_match = self.table.take(cells)
            on_mismatch = self.restart.take(step_symbols)
            current = entries[step] = np.where(
                self.reads.take(cells) == step_symbols, on_match, on_mismatch
            )
        return entries.T.ravel()

    def _mend_seams(self, symbols: memoryview, entries: memoryview) -> None:
        """Reparse from each lane boundary until the result agrees with the speculative parse.

        The two usually converge quickly.
        """
        table, expected_symbols, restart = map(
            memoryview, (self.table, self.reads, self.restart)
        )
        position, end = 0, len(entries)
        for lane_start in range(_LANE_BYTES, end, _LANE_BYTES):
            position = max(position, lane_start)
            entry = entries[position - 1]
            while position < end:
                symbol = symbols[position]
                cell = (entry >> 1) + symbol
                entry = (
                    table[cell] if expected_symbols[cell] == symbol else restart[symbol]
                )
                if entry == entries[position]:
                    break
                entries[position] = entry
                position += 1


def _compute_row_offsets(
    num_states: int, source: np.ndarray, symbol: np.ndarray, width: int
) -> np.ndarray:
    """Allocate a full row to each multi-edge state, and overlap the other rows one cell apart.

    Overlapping rows are sorted by their only symbol, so that no two edges collide in a cell.
    """
    only_symbol = np.zeros(num_states, np.uint8)
    only_symbol[source] = symbol
    can_overlap = np.bincount(source, minlength=num_states) <= 1
    order = np.lexsort((only_symbol, can_overlap))
    row_offsets = np.empty(num_states, np.int32)
    row_offsets[order] = sizes_to_offsets(np.where(can_overlap[order], 1, width))[:-1]
    return row_offsets
