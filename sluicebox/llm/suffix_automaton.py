"""Build a suffix automaton for a reference text and greedily parse other texts into substrings of the reference."""

import numpy as np

PADDING = b"\0"


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return (state, byte, next state) transitions. Paths from state 0 match exactly the reference's substrings."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last_state = 0

    def add_state(outgoing: dict, link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last_state = last_state, add_state({}, 0, max_length[last_state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last_state] = next_state = transitions[state][byte]
        if max_length[next_state] > max_length[state] + 1:
            clone = add_state(
                dict(transitions[next_state]),
                suffix_link[next_state],
                max_length[state] + 1,
            )
            suffix_link[next_state] = suffix_link[last_state] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(rows, "<i4").reshape(-1, 3)


def count_phrases(transitions: np.ndarray, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of ``byte_matrix``.

    A byte missing from the reference counts as its own phrase. Columns are padded with ``PADDING``, which is not
    counted.
    """
    states, symbols, targets = transitions.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = len(alphabet) + 2
    byte_to_column = np.ones(256, np.intp)
    byte_to_column[ord(PADDING)], byte_to_column[alphabet] = 0, np.arange(2, width)

    # Each entry is the next state's row offset shifted left by 1, with the low bit set if the byte starts a new phrase.
    from_root, from_non_root = states == 0, states > 0
    restart_row = np.minimum(np.arange(width, dtype=np.int32), 1)
    restart_row[byte_to_column[symbols[from_root]]] += 2 * width * targets[from_root]
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[states[from_non_root] * width + byte_to_column[symbols[from_non_root]]] = (
        2 * width * targets[from_non_root]
    )

    entries, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
    for byte_row in byte_matrix:
        entries = table.take((entries >> 1) + byte_to_column.take(byte_row))
        phrase_counts += entries & 1
    return phrase_counts
