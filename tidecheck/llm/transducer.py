"""State machines for byte-level BPE: encoding bytes to token ids and decoding token ids to text."""

import os
import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecheck.llm.batches import binary_array, to_bytes_and_offsets

ID_BYTES = 4
_NO_RANK = 1 << 32
# The input symbol that marks the end of a piece.
_END_SYMBOL = 256
_NUM_SYMBOLS = _END_SYMBOL + 1
# The sentinel key for an empty hash table slot, and an odd multiplier for hashing keys.
_FREE, _SCATTER = -1, 0x9E3779B1
# With this many pieces or fewer, a scalar loop is faster than the vectorised path.
_SMALL_PIECE_COUNT = 16


class MergeTransducer:
    """BPE as a deterministic transducer that reads each piece in a single left-to-right pass.

    A state is the bytes that have been read but not yet emitted. Whatever input follows, the token
    covering the last pending byte must start where the remaining bytes are a prefix of some token,
    and the bytes before it are merged independently. The common prefix of these candidate
    tokenizations is final, so the transition emits it. The lookahead therefore depends on the
    vocabulary, not on the piece.

    The state space is too large to precompute. Transitions are computed lazily from the merge
    ranks, and the table is reset when it reaches ``most_states`` states. Each state sees few of the
    257 symbols, so a hash table is used: it takes 48 bytes per state instead of a kilobyte.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 1 << 18):
        self._ranks = ranks
        self._most_states = most_states
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._tokens = pa.array(list(ranks))
        self._ids = pa.array([self._packed([token]) for token in ranks])
        self._outputs = {b"": 0}
        self._forget()

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": 0}
        self._readings = {}
        # Transitions are keyed by state and symbol. The load factor is at most 0.5.
        self._keys = np.full(4 * self._most_states, _FREE, np.int32)
        self._target, self._output = np.zeros((2, len(self._keys)), np.int32)
        self._moves = 0

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as little-endian 32-bit ids. A piece in the vocabulary maps to its own id."""
        if len(self._outputs) > self._most_states:
            self._outputs = {b"": 0}
            self._forget()
        # Batch pieces of similar length, keeping batches small enough for their states to fit the table.
        order = np.argsort(-pc.binary_length(pieces).to_numpy())
        batches = np.array_split(order, 1 + 16 * len(order) // self._most_states)
        merged_ids = pa.concat_arrays(
            [self._run(pieces.take(batch)) for batch in batches]
        )
        exact_match_ids = self._ids.take(pc.index_in(pieces, self._tokens))
        return pc.coalesce(exact_match_ids, merged_ids.take(np.argsort(order)))

    def _run(self, pieces: pa.Array) -> pa.Array:
        """Run each piece and its end symbol through the transducer. Pieces must be sorted longest first."""
        data, offsets = to_bytes_and_offsets(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        states, emitted = np.zeros(len(pieces), np.int32), np.zeros(
            len(symbols), np.int32
        )
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            if num_active <= _SMALL_PIECE_COUNT:
                for piece_idx, pending in enumerate(
                    [self._pending[state] for state in states[:num_active]]
                ):
                    remaining = slice(offsets[piece_idx] + step, offsets[piece_idx + 1])
                    emitted[remaining] = np.fromiter(
                        self._walk(pending, symbols[remaining]), np.int32
                    )
                break
            states, positions = (
                self._with_room(states[:num_active]),
                offsets[:num_active] + step,
            )
            keys = states * _NUM_SYMBOLS + symbols[positions]
            slots = self._slots(keys)
            for miss_idx in np.flatnonzero(self._keys[slots] == _FREE).tolist():
                slots[miss_idx] = self._move(int(keys[miss_idx]), int(slots[miss_idx]))
            states, emitted[positions] = self._target[slots], self._output[slots]
        positions = np.flatnonzero(emitted)
        ids, id_offsets = to_bytes_and_offsets(
            pa.array(list(self._outputs)).take(emitted[positions])
        )
        return binary_array(ids, id_offsets[np.searchsorted(positions, offsets)])

    def _walk(self, pending: bytes, symbols: np.ndarray) -> Iterator[int]:
        """Yield the output index of each transition for one piece, starting from state ``pending``."""
        state = self._state(pending)
        for symbol in memoryview(symbols):
            if self._room() < 1:
                (state,) = self._with_room(np.array([state])).tolist()
            key = state * _NUM_SYMBOLS + symbol
            slot = self._move(key, (key * _SCATTER >> 12) % len(self._keys))
            state = self._target.item(slot)
            yield self._output.item(slot)

    def _room(self) -> int:
        return min(
            self._most_states - len(self._pending), len(self._keys) // 2 - self._moves
        )

    def _with_room(self, states: np.ndarray) -> np.ndarray:
        """Ensure capacity for one new transition per state; return the states, remapped after a reset."""
        if len(states) <= self._room():
            return states
        pending = [self._pending[state] for state in states]
        self._forget()
        return np.array([self._state(bytes_read) for bytes_read in pending], np.int32)

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is missing."""
        slots = (keys.astype(np.int64) * _SCATTER >> 12) % len(self._keys)
        unresolved = np.arange(len(keys))
        while len(unresolved):
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys != _FREE)
            ]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        return slots

    def _move(self, key: int, slot: int) -> int:
        """Return a transition's slot, probing from ``slot``. Compute and insert it if it is missing."""
        while (stored_key := self._keys.item(slot)) not in (key, _FREE):
            slot = (slot + 1) % len(self._keys)
        if stored_key == _FREE:
            state, symbol = divmod(key, _NUM_SYMBOLS)
            emitted, remaining = self.transition(self._pending[state], symbol)
            self._keys[slot], self._target[slot] = key, self._state(remaining)
            self._output[slot] = self._outputs.setdefault(
                self._packed(emitted), len(self._outputs)
            )
            self._moves += 1
        return slot

    def transition(
        self, pending: bytes, symbol: int
    ) -> tuple[tuple[bytes, ...], bytes]:
        """Consume one symbol and return the tokens that become final and the bytes still pending."""
        if symbol == _END_SYMBOL:
            return self._merged(pending), b""
        pending += bytes([symbol])
        starts = (
            start
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        )
        emitted = os.path.commonprefix(
            [self._merged(pending[:start]) for start in starts]
        )
        return emitted, pending[sum(map(len, emitted)) :]

    def _merged(self, pending: bytes) -> tuple[bytes, ...]:
        """Tokenize ``pending`` as a complete input, merging the leftmost lowest-rank pair first."""
        if pending not in self._readings:
            tokens = [pending[i : i + 1] for i in range(len(pending))]
            while len(tokens) > 1:
                ranks = [self._ranks.get(a + b, _NO_RANK) for a, b in pairwise(tokens)]
                best = ranks.index(min(ranks))
                if ranks[best] == _NO_RANK:
                    break
                tokens[best : best + 2] = [tokens[best] + tokens[best + 1]]
            self._readings[pending] = tuple(tokens)
        return self._readings[pending]

    def _packed(self, tokens: Sequence[bytes]) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))


def _build_utf8_transitions() -> list[list[int]]:
    """Build the DFA transition table for well-formed UTF-8, per Table 3-7 of the Unicode Standard.

    State 0 is a character boundary. An invalid continuation byte is reprocessed from state 0.
    """
    # For each nonzero state: the valid range of the next byte, and the state it leads to.
    continuation_rules = {
        1: (0x80, 0xBF, 0),
        2: (0x80, 0xBF, 1),
        3: (0x80, 0xBF, 2),
        4: (0xA0, 0xBF, 1),
        5: (0x80, 0x9F, 1),
        6: (0x90, 0xBF, 2),
        7: (0x80, 0x8F, 2),
    }
    start_transitions = (
        [0] * 0xC2 + [1] * 30 + [4] + [2] * 12 + [5, 2, 2, 6, 3, 3, 3, 7] + [0] * 11
    )
    return [start_transitions] + [
        [
            next_state if low <= byte <= high else start_transitions[byte]
            for byte in range(256)
        ]
        for low, high, next_state in continuation_rules.values()
    ]


_UTF8_TRANSITIONS = _build_utf8_transitions()


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build the id-to-bytes lookup table. The last entry and any gaps hold U+FFFD for unknown ids."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


class StreamDecoder:
    """Incrementally decode token ids to text, buffering any incomplete trailing character.

    Unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, tokens: pa.Array):
        self._tokens, self._held = tokens, b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the characters they complete."""
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        data = self._held + to_bytes_and_offsets(tokens)[0].tobytes()
        # An incomplete character has at most three bytes, so the last three determine the DFA state.
        state, boundary = 0, len(data)
        for position in range(max(len(data) - 3, 0), len(data)):
            state = _UTF8_TRANSITIONS[state][data[position]]
            if _UTF8_TRANSITIONS[0][data[position]]:
                boundary = position
        boundary = boundary if state else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush and decode any buffered bytes at the end of the stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
