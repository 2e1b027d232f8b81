"""Concatenated page token streams, with a suffix array for finding repeated substrings.

A token is a tag or a sentence, hashed to 64 bits. The lowest byte stores its length: 1 for a tag,
or the approximate word count for a sentence. A substring is *long* if its token lengths sum to at
least ``min_length``. Every token of a long repeat lies in a long repeat of at most ``min_length``
tokens, so suffixes only need to be sorted to that depth.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidecheck.llm.batches import counts_to_offsets, mix64, counts_to_group_ids
from tidecheck.llm.markup import Page

MAX_TOKEN_LENGTH = 255
_CHARACTERS_PER_WORD = 6


class Streams:
    """The concatenated ``tokens`` of a batch of pages, with per-page token ``counts``."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        self.tokens = tokens
        self.counts = counts
        self._pages = counts_to_group_ids(counts)

    @classmethod
    def of(cls, pages: Sequence[Page], hosts: np.ndarray) -> "Streams":
        """Build streams from pages. Hashes are salted by host so tokens only match within a host."""
        counts = np.array([len(page.tokens) for page in pages], np.int64)
        hashes = [
            xxh3_64_intdigest(token.encode()) for page in pages for token in page.tokens
        ]
        char_counts = np.array(
            [size for page in pages for size in page.characters], np.uint64
        )
        lengths = np.minimum(1 + char_counts // _CHARACTERS_PER_WORD, MAX_TOKEN_LENGTH)
        salted = mix64(
            np.array(hashes, np.uint64) + np.repeat(hosts.view(np.uint64), counts)
        )
        return cls(salted << 8 | lengths, counts)

    def suffix_array(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix array by prefix doubling, sorting on the first ``depth`` tokens.

        Also returns the longest common prefix (LCP) array: the number of leading tokens each suffix
        shares with the previous one, capped at ``depth``.
        """
        size = len(self.tokens)
        ranks = np.unique(self.tokens, return_inverse=True)[1] + 1
        token_ids = np.pad(ranks, (0, depth))
        for power in range((depth - 1).bit_length()):
            shifted_ranks = np.pad(ranks, (0, 1 << power))[1 << power :]
            ranks = (
                np.unique(ranks * (size + 1) + shifted_ranks, return_inverse=True)[1]
                + 1
            )
        suffixes = np.argsort(ranks)
        lcp, matching = np.zeros(size, np.int64), np.arange(1, size)
        for offset in range(depth):
            current, previous = (
                token_ids[suffixes[matching - lag] + offset] for lag in (0, 1)
            )
            matching = matching[current == previous]
            lcp[matching] += 1
        return suffixes, lcp

    def repeats(
        self, min_length: int, min_pages: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of long substrings on at least ``min_pages`` pages."""
        suffixes, lcp = self.suffix_array(min_length)
        hashes, frequencies = [], []
        for n, (is_long, ngram_hashes) in enumerate(
            self._from_each_token(min_length), 1
        ):
            # Suffixes that share a prefix form a contiguous interval of the suffix array.
            candidates = np.flatnonzero(is_long[suffixes])
            interval_ids = np.cumsum(lcp < n)[candidates]
            page_counts = self._pages_of(interval_ids, suffixes[candidates], 0)
            frequent_ids = np.flatnonzero(page_counts >= max(min_pages, 1))
            hashes.append(
                ngram_hashes[
                    suffixes[candidates[np.searchsorted(interval_ids, frequent_ids)]]
                ]
            )
            frequencies.append(page_counts[frequent_ids])
        return np.concatenate(hashes), np.concatenate(frequencies)

    def count(self, hashes: np.ndarray, min_length: int) -> np.ndarray:
        """Count the pages that contain each substring in ``hashes``."""
        occurrences = self._occurrences(hashes, min_length)
        return sum(
            self._pages_of(hash_indices, starts, len(hashes))
            for starts, hash_indices in occurrences
        )

    def cover(
        self, hashes: np.ndarray, grades: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Return each token's maximum grade among the given substrings covering it, or 0 if none."""
        max_grades = np.zeros(len(self.tokens), grades.dtype)
        for n, (starts, hash_indices) in enumerate(
            self._occurrences(hashes, min_length), 1
        ):
            for offset in range(n):
                np.maximum.at(max_grades, starts + offset, grades[hash_indices])
        return max_grades

    def _pages_of(
        self, substring_ids: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Count the distinct pages per substring id, given the start of each occurrence."""
        pairs = np.sort(substring_ids << 32 | self._pages[starts])
        return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=size)

    def _occurrences(self, hashes: np.ndarray, min_length: int) -> Iterator[tuple]:
        """For each n-gram size from 1, yield match positions and their indices into ``hashes``."""
        target_hashes = pa.array(hashes)
        for is_long, ngram_hashes in self._from_each_token(min_length):
            hash_indices = (
                pc.index_in(ngram_hashes, target_hashes)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            starts = np.flatnonzero(is_long & (hash_indices >= 0))
            yield starts, hash_indices[starts]

    def _from_each_token(
        self, min_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size from 1, yield a mask and the hash of the n-gram at each position.

        The mask is true where the n-gram is long and does not cross a page boundary.
        """
        size = len(self.tokens)
        remaining_in_page = counts_to_offsets(self.counts)[self._pages + 1] - np.arange(
            size
        )
        padded = np.pad(self.tokens, (0, min_length))
        hashes, lengths = np.zeros((2, size), np.uint64)
        for offset in range(min_length):
            shifted_tokens = padded[offset : offset + size]
            hashes = mix64(hashes + shifted_tokens)
            lengths = lengths + (shifted_tokens & MAX_TOKEN_LENGTH)
            yield (remaining_in_page > offset) & (lengths >= min_length), hashes.view(
                np.int64
            )
