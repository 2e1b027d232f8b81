"""Sum over all segmentations of words into vocabulary pieces, vectorised across words.

A word that is much longer than the rest, such as a text without spaces, is processed individually
and vectorised across its chunks instead. Both code paths compute the exact sum.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidecheck.llm.batches import to_bytes_and_offsets

# Block size (words x models), chosen so that the working arrays fit in the CPU cache.
_BLOCK_CELLS = 1 << 16
# Words longer than this many bytes are processed individually when that is faster.
_LONG_WORD_THRESHOLD = 1024
# Sentinels in piece tables: no matching piece, and padding past the end of the word.
_NO_PIECE, _FILLER = -1, -2


class _LatticeStep(NamedTuple):
    """The ``word``, ``start`` and ``piece`` id of each piece that ends at one byte position.

    For each word that reaches this position, ``growth`` is the probability of the current prefix
    divided by that of the prefix one byte shorter. Using these ratios prevents underflow on long
    words. ``mass`` is each piece's contribution to its word's ``growth``.
    """

    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    mass: np.ndarray
    growth: np.ndarray


class PieceLattice:
    """The forward-backward algorithm for unigram models that share a vocabulary.

    Probabilities have one row per model and one column per piece id, and must be positive.
    """

    def __init__(self, ranks: dict[bytes, int]):
        # Bitmap trie in breadth-first order: the n-th set (node, byte) bit points to node n.
        prefixes = {token[:end] for token in ranks for end in range(len(token) + 1)}
        nodes = {
            path: n
            for n, path in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [nodes[path[:-1]] << 8 | path[-1] for path in nodes if path], np.uint64
        )
        self._bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(self._bits, edges >> 6, np.uint64(1) << (edges & 63))
        counts = np.bitwise_count(self._bits)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self._piece = np.array([ranks.get(path, -1) for path in nodes])
        # For each byte value, whether it is followed by a space in any piece.
        self.precedes_space = np.zeros(256, bool)
        self.precedes_space[[path[-2] for path in nodes if path[1:].endswith(b" ")]] = (
            True
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood for each model and word, marginalised over segmentations."""
        result = np.zeros((len(probabilities), len(words)))
        long_ids, batched_ids = _split_by_length(words, len(probabilities))
        for block, steps in self._blocks(words, batched_ids, probabilities):
            total = np.zeros((len(probabilities), len(block)))
            for step in steps:
                total[:, : step.growth.shape[1]] += np.log(step.growth)
            result[:, block] = total
        for word_id, pieces_by_start in self._tables(words, long_ids):
            pieces_by_end = _reindex_by_end(pieces_by_start)
            result[:, word_id] = [
                _prefix_log_probs(pieces_by_end, model)[-1] for model in probabilities
            ]
        return result

    def expected_counts(
        self, words: pa.Array, frequencies: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by word frequency."""
        counts = np.zeros(len(probabilities))
        long_ids, batched_ids = _split_by_length(words, 1)
        for block, steps in self._blocks(words, batched_ids, probabilities[None, :]):
            steps = list(steps)
            # For each position and word, the expected number of occurrences with a boundary there.
            boundaries = [np.zeros(step.growth.shape[1]) for step in [steps[0], *steps]]
            num_longer = 0
            for end, step in reversed(list(enumerate(steps, 1))):
                ending_words = slice(num_longer, len(boundaries[end]))
                boundaries[end][ending_words], num_longer = (
                    frequencies[block[ending_words]],
                    ending_words.stop,
                )
                expected = (
                    boundaries[end][step.word]
                    * step.mass[0]
                    / step.growth[0][step.word]
                )
                np.add.at(counts, step.piece, expected)
                starts, first_indices = np.unique(step.start, return_index=True)
                for start, first, stop in zip(
                    starts, first_indices, [*first_indices[1:], len(expected)]
                ):
                    boundaries[start][step.word[first:stop]] += expected[first:stop]
        for word_id, pieces_by_start in self._tables(words, long_ids):
            log_alpha = _prefix_log_probs(
                _reindex_by_end(pieces_by_start), probabilities
            )
            log_beta = _prefix_log_probs(pieces_by_start[::-1], probabilities)[::-1]
            for length, pieces in enumerate(pieces_by_start.T, 1):
                starts = np.flatnonzero(pieces >= 0)
                context_weights = np.exp(
                    log_alpha[starts] + log_beta[starts + length] - log_alpha[-1]
                )
                expected = (
                    frequencies[word_id]
                    * context_weights
                    * probabilities[pieces[starts]]
                )
                np.add.at(counts, pieces[starts], expected)
        return counts

    def _descend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the trie nodes with a child for their byte, and those children."""
        slots = nodes << 2 | next_bytes >> 6
        bits = self._bits[slots] << (63 - (next_bytes & 63))
        matched = np.flatnonzero(bits.view(np.int64) < 0)
        return matched, self._before[slots[matched]] + np.bitwise_count(bits[matched])

    def _tables(
        self, words: pa.Array, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each selected word's index and its piece table, indexed by [start, length - 1]."""
        data, offsets = to_bytes_and_offsets(words)
        for word_id in word_ids.tolist():
            text = data[offsets[word_id] : offsets[word_id + 1]]
            columns = []
            starts = np.arange(len(text))
            nodes = np.zeros(len(text), np.int64)
            while num_in_bounds := np.searchsorted(starts, len(text) - len(columns)):
                matched, nodes = self._descend(
                    nodes[:num_in_bounds], text[starts[:num_in_bounds] + len(columns)]
                )
                starts = starts[matched]
                columns.append(np.full(len(text), _NO_PIECE, np.int32))
                columns[-1][starts] = self._piece[nodes]
            yield word_id, np.stack(columns, axis=1)

    def _blocks(
        self, words: pa.Array, order: np.ndarray, probabilities: np.ndarray
    ) -> Iterator:
        """Yield blocks of the given non-empty words, longest first, each with its forward pass."""
        data, offsets = to_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        block_size = max(1, _BLOCK_CELLS // max(len(probabilities), 4))
        for start in range(0, len(order), block_size):
            block = order[start : start + block_size]
            yield block, self._forward(
                data, offsets[block], lengths[block], probabilities
            )

    def _forward(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        probabilities: np.ndarray,
    ) -> Iterator[_LatticeStep]:
        """Run the forward pass, advancing all partial matches through the trie byte by byte."""
        word_ids = starts = nodes = np.zeros(0, np.int64)
        # Probability of the prefix before each piece, divided by that of all bytes read so far.
        scaled_alpha = np.zeros((len(probabilities), 0))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1))
        for position, count in enumerate(active_counts[:-1]):
            word_ids = np.concatenate([word_ids, np.arange(count)])
            starts = np.concatenate([starts, np.full(count, position)])
            nodes = np.concatenate([nodes, np.zeros(count, np.int64)])
            scaled_alpha = np.concatenate(
                [scaled_alpha, np.ones((len(probabilities), count))], axis=1
            )

            matched, nodes = self._descend(nodes, data[offsets[word_ids] + position])
            pieces = self._piece[nodes]

            completed = matched[pieces >= 0]
            pieces = pieces[pieces >= 0]
            piece_word_ids = word_ids[completed]
            mass = scaled_alpha.take(completed, axis=1) * probabilities.take(
                pieces, axis=1
            )
            growth = np.array(
                [np.bincount(piece_word_ids, model_mass, count) for model_mass in mass]
            )
            yield _LatticeStep(piece_word_ids, starts[completed], pieces, mass, growth)

            has_next_byte = word_ids[matched] < active_counts[position + 1]
            matched = matched[has_next_byte]
            nodes = nodes[has_next_byte]
            word_ids = word_ids[matched]
            starts = starts[matched]
            scaled_alpha = scaled_alpha.take(matched, axis=1) / growth.take(
                word_ids, axis=1
            )


def _split_by_length(words: pa.Array, num_models: int) -> list[np.ndarray]:
    """Return the indices of words to process individually and in batches, each longest first.

    Costs are rough estimates in microseconds. A batched step has a fixed cost, however few words
    are still active.
    """
    lengths = np.diff(to_bytes_and_offsets(words)[1])
    order = np.argsort(-lengths, kind="stable")
    long_lengths = lengths[order][: np.count_nonzero(lengths > _LONG_WORD_THRESHOLD)]
    individual_cost = np.append(
        0, np.cumsum(num_models * (30 * np.sqrt(long_lengths) + long_lengths))
    )
    return np.split(
        order, [np.argmin(individual_cost + 60 * np.append(long_lengths, 0))]
    )


def _reindex_by_end(pieces_by_start: np.ndarray) -> np.ndarray:
    """Convert a piece table indexed by first byte to one indexed by last byte."""
    return np.stack(
        [np.roll(pieces, shift) for shift, pieces in enumerate(pieces_by_start.T)],
        axis=1,
    )


def _prefix_log_probs(
    pieces_by_end: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log marginal probability of each prefix of a word, given its pieces by last byte.

    The forward recurrence is linear in the probabilities of the last few prefixes, so the word can
    be split into chunks. A first vectorised pass computes each chunk's transfer matrix. Chaining
    the matrices gives each chunk's initial state, and a second pass scans from those states.
    """
    word_length, max_piece_length = pieces_by_end.shape
    chunk_size = math.isqrt(word_length) + 1
    padded = np.pad(
        pieces_by_end,
        [(0, chunk_size * chunk_size - word_length), (0, 0)],
        constant_values=_FILLER,
    )
    steps = padded.reshape(chunk_size, chunk_size, max_piece_length).swapaxes(0, 1)
    piece_probs = np.append(probabilities, [1.0, 0.0])

    def scan_chunks(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        growth = np.empty((chunk_size, chunk_size))
        for step, pieces in enumerate(steps):
            alpha = piece_probs[pieces][:, None] @ state
            growth[:, step] = alpha.sum(axis=(1, 2))
            state = (
                np.concatenate([alpha, state[:, :-1]], axis=1)
                / growth[:, step, None, None]
            )
        return state, growth

    transfer_matrices, _ = scan_chunks(
        np.tile(np.eye(max_piece_length), (chunk_size, 1, 1))
    )
    initial_states = [np.eye(max_piece_length, 1)]
    for matrix in transfer_matrices[:-1]:
        state = matrix @ initial_states[-1]
        initial_states.append(state / state[0])
    _, growth = scan_chunks(np.array(initial_states))
    return np.append(0.0, np.cumsum(np.log(growth.ravel()[:word_length])))
