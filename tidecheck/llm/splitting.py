"""Pre-tokenize texts according to the split pattern of the byte-level vocabularies."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecheck.llm.batches import (
    binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

# The vocabularies' split pattern. BPE merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


class PreTokenizer:
    """Vectorized pre-tokenizer that finds the boundaries between ``SPLIT_PATTERN`` matches.

    Whether a boundary precedes a character depends only on a few neighbouring characters, so the
    pattern reduces to comparing shifted arrays, which is many times faster than regex matching.
    """

    def __init__(self):
        # Classify characters with Arrow's Unicode tables, whose version matches tiktoken's.
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        widths = 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points)
        encoded = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        characters = binary_array(encoded, counts_to_offsets(widths)).cast(pa.string())
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        self._kinds[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
        self._kinds[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _NUMBER
        self._kinds[_WHITESPACE_CODE_POINTS] = _WHITE

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as a flat array, and each text's offsets into it."""
        data, offsets = to_bytes_and_offsets(texts)
        padded = np.append(data, np.zeros(3, np.uint8))
        char_classes, widths = self._kinds_and_widths(padded)
        is_text_start = np.zeros(len(padded), bool)
        is_text_start[offsets] = True

        is_boundary = is_text_start.copy()
        is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace before non-whitespace. A space attaches to the next token.
        is_whitespace = char_classes == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )
        is_boundary[run_ends + 1 - widths[run_ends]] = True
        is_boundary[run_ends[padded[run_ends] == ord(" ")] + 1] = False
        # An apostrophe that starts a pre-token consumes only the letters of a contraction.
        apostrophes = np.flatnonzero((padded == ord("'")) & is_boundary)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == letter)
                    & ~is_text_start[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        boundaries = np.flatnonzero(is_boundary[: len(data) + 1])
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _kinds_and_widths(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each byte, the class and UTF-8 width of the character it belongs to."""
        char_classes = self._kinds[:256][data]
        widths = np.ones(len(data), np.int8)
        lead_indices = np.flatnonzero(data >= 0xC0)
        lead_byte = data[lead_indices].astype(np.int64)
        width = 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
        code_point = lead_byte & (0x7F >> width)
        for offset in (1, 2, 3):
            code_point = np.where(
                offset < width,
                code_point << 6 | data[lead_indices + offset] & 0x3F,
                code_point,
            )
        multibyte_indices = concat_ranges(lead_indices, width)
        char_classes[multibyte_indices] = np.repeat(
            self._kinds[np.minimum(code_point, sys.maxunicode)], width
        )
        widths[multibyte_indices] = np.repeat(width, width)
        return char_classes, widths
