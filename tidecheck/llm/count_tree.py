"""An R-tree over set count vectors, used for the Jaccard similarity join within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per
bucket. The overlap of two sets is at most the sum of their element-wise minima. Likewise, a set's
overlap with any set in a bounding box is at most the sum of its element-wise minima with the box's
upper corner. See Zhang et al.,
"An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tidecheck.llm.batches import counts_to_offsets, counts_to_group_ids, concat_ranges

_FANOUT = 8
# Keeps the count vectors sparse, so that even a bounding box of unrelated sets is mostly zeros.
_GROUPS_PER_TOKEN = 4


class CountTree:
    """Index of non-empty sets of 64-bit hashes, given as concatenated ``tokens`` and ``sizes``."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        num_buckets = _GROUPS_PER_TOKEN * len(tokens) // len(sizes)
        flat_idx = counts_to_group_ids(sizes) * num_buckets + (
            tokens % np.uint64(num_buckets)
        ).astype(np.int64)
        counts = np.bincount(flat_idx, minlength=len(sizes) * num_buckets).reshape(
            -1, num_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._sizes = sizes
        self._order = self._packed(np.arange(len(sizes)))
        # Each level stores its nodes' upper corners and minimum set sizes; the leaves come last.
        self._levels = [(self._points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            parent_corners = np.stack(
                [corners[start : start + _FANOUT].max(axis=0) for start in starts]
            )
            self._levels.insert(
                0, (parent_corners, np.minimum.reduceat(min_sizes, starts))
            )

    def _packed(self, set_ids: np.ndarray) -> np.ndarray:
        """Order sets for locality by recursively splitting on the highest-variance dimension."""
        if len(set_ids) <= _FANOUT:
            return set_ids
        points = self._points[set_ids]
        split_dim = points.var(axis=0, dtype=np.float32).argmax()
        set_ids = set_ids[np.argsort(points[:, split_dim], kind="stable")]
        split_pos = 1 << ((len(set_ids) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packed(set_ids[:split_pos]), self._packed(set_ids[split_pos:])]
        )

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the sets whose similarity upper bound meets the threshold, including this one."""
        point = self._points[set_id]
        size = self._sizes[set_id]
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            overlap = (
                np.minimum(corners[nodes], point)
                .sum(axis=1, dtype=np.uint32)
                .astype(int)
            )
            union = size + np.maximum(min_sizes[nodes] - overlap, 0)
            nodes = nodes[_is_similar(overlap, union, self._threshold)]
        return self._order[nodes]


def _is_similar(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator


def find_verified_links(
    tokens: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set ids with the later, differently labeled sets that meet the Jaccard threshold.

    With ``spanning``, labels are merged as links are found, and only one link per label is emitted.
    This gives the same connected components and takes linear work when all sets are similar.
    """
    tree = CountTree(tokens, sizes, threshold)
    vocab, token_ids = np.unique(tokens, return_inverse=True)
    offsets = counts_to_offsets(sizes)
    labels = labels.copy()
    in_query = np.zeros(len(vocab), bool)
    for set_id in range(len(sizes) - 1):
        if (labels[set_id + 1 :] == labels[set_id]).all():
            return
        candidates = tree.candidates(set_id)
        candidates = candidates[
            (candidates > set_id) & (labels[candidates] != labels[set_id])
        ]
        if not len(candidates):
            continue
        query_tokens = token_ids[offsets[set_id] : offsets[set_id + 1]]
        in_query[query_tokens] = True
        is_shared = in_query[
            token_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_query[query_tokens] = False
        overlap = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _is_similar(overlap, sizes[set_id] + sizes[candidates] - overlap, threshold)
        ]
        if spanning:
            merged_labels, first_idx = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[set_id]
            matches = matches[first_idx]
        yield set_id, matches
