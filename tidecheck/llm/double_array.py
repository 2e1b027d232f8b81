"""A double-array trie over integer sequences, with vectorized construction and traversal.

A state's child for a digit is stored in slot ``base[state] + digit``, provided that
``check[slot] == state``. See Aoe,
"An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989). Each symbol is
split into hexadecimal digits, so a state's children span at most sixteen slots regardless of the
alphabet size. The arrays therefore grow linearly with the input.
"""

import numpy as np

from tidecheck.llm.batches import counts_to_offsets

DEAD, ROOT = 0, 1
_DIGIT_BITS = 4
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


class DoubleArrayTrie:
    """Trie of distinct sequences of non-negative symbols, given concatenated with their ``lengths``.

    ``accepts`` maps each state to the index of the sequence that ends there, or -1 if none does.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self._largest = int(symbols.max(initial=1))
        self._shifts = range(0, self._largest.bit_length(), _DIGIT_BITS)[::-1]
        states = np.full(len(lengths), ROOT)
        starts = counts_to_offsets(lengths)[:-1]
        self.base = np.zeros(ROOT + 1, np.int32)
        self.check = np.full(ROOT + 1, -1, np.int32)
        for level in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > level)
            for shift in self._shifts:
                digits = symbols[starts[active] + level] >> shift & _DIGIT_MASK
                edges, edge_idx = np.unique(
                    states[active] << _DIGIT_BITS | digits, return_inverse=True
                )
                states[active] = self._add(edges >> _DIGIT_BITS, edges & _DIGIT_MASK)[
                    edge_idx
                ]
        # Append a sentinel slot with no parent; out-of-range lookups are clipped to it.
        self._extend(1)
        self.accepts = np.full(len(self.check), -1, np.int32)
        self.accepts[states] = np.arange(len(lengths))

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, or ``DEAD`` if there is no transition."""
        states = states * ((0 <= symbols) & (symbols <= self._largest))
        for shift in self._shifts:
            slots = self.base.take(states) + (symbols >> shift & _DIGIT_MASK)
            states = slots * (self.check.take(slots, mode="clip") == states)
        return states

    def _add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Allocate and return a slot for each of the sorted edges.

        Sibling groups are laid out consecutively, and nodes without siblings fill the gaps.
        """
        group_starts = np.flatnonzero(np.diff(parents, prepend=DEAD))
        child_counts = np.diff(group_starts, append=len(parents))
        min_digits = digits[group_starts]
        offsets = counts_to_offsets(
            (child_counts > 1)
            * (digits[group_starts + child_counts - 1] - min_digits + 1)
        )
        slots = np.repeat(offsets[:-1] - min_digits, child_counts) + digits
        is_only_child = np.repeat(child_counts == 1, child_counts)
        is_free = np.ones(offsets[-1] + is_only_child.sum(), bool)
        is_free[slots[~is_only_child]] = False
        slots[is_only_child] = np.flatnonzero(is_free)[: is_only_child.sum()]

        slots += len(self.check)
        self._extend(slots.max() + 1 - len(self.check))
        self.base[parents], self.check[slots] = slots - digits, parents
        return slots

    def _extend(self, num_slots: int) -> None:
        self.base = np.pad(self.base, (0, num_slots))
        self.check = np.pad(self.check, (0, num_slots), constant_values=-1)
