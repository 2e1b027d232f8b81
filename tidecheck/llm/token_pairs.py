"""Encode texts with two tokenizers and align their tokens by byte span.

Neither tokenizer lets a token extend from a visible character into a following space, so texts are
split there and each distinct word is encoded and aligned once. Frequent words are cached.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecheck.llm.batches import (
    binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    join_by_group,
    sum_by_group,
)

ID_BITS = 20
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
# Tokenizer files are broadcast, so their size is limited.
_MAX_FILE_BYTES = 64 << 20
_MAX_CACHE_BYTES = 32 << 20
# Matches a space after a visible ASCII character, a two-byte letter or a possible last byte of one.
_CROSSES_WORD_BOUNDARY = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|\A[\x80-\xbf]) ")


@dataclass(frozen=True)
class TokenizerFiles:
    """File contents of tokenizer A (byte-level ``tokenizers``) and tokenizer B (SentencePiece)."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(
        cls, byte_level_path: str | None = None, sentencepiece_path: str | None = None
    ) -> "TokenizerFiles":
        """Read and validate both tokenizer files, defaulting to those in ``TOKENIZER_DIR``."""
        paths = [
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
            for path, default_name in [
                (byte_level_path, BYTE_LEVEL_FILE),
                (sentencepiece_path, PIECES_FILE),
            ]
        ]
        if max(path.stat().st_size for path in paths) > _MAX_FILE_BYTES:
            raise ValueError(
                f"a tokenizer file may have {_MAX_FILE_BYTES} bytes at most"
            )
        files = cls(*(path.read_bytes() for path in paths))
        for path, vocab in zip(paths, TokenAligner(files).token_bytes):
            if len(vocab) > 1 << ID_BITS or any(
                map(_CROSSES_WORD_BOUNDARY.search, vocab.to_pylist())
            ):
                raise ValueError(
                    f"{path} has too many tokens, or some that span several words"
                )
        return files


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. Non-printable bytes are stored as code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code_point_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.vocab_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]


class TokenAligner:
    """Align two tokenizations to compute ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    A link is a pair of overlapping tokens, packed as ``b_id << ID_BITS | a_id``.
    """

    def __init__(self, files: TokenizerFiles):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(files.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=files.pieces)
        self.token_bytes = [
            pa.array(_decode_byte_level_vocab(self._a)),
            pa.array(_decode_sentencepiece_vocab(self._b)),
        ]
        self._decimals = pa.array(range(max(map(len, self.token_bytes)))).cast(
            pa.string()
        )
        self._known = self._align_words(pa.array([b" a"]))

    def __call__(self, texts: pa.Array) -> dict:
        words, word_counts = _split_before_spaces(texts)
        cache_rows = self._rows_of(words)
        is_exact = (
            sum_by_group(~np.asarray(self._known["is_exact"])[cache_rows], word_counts)
            == 0
        )
        cache_rows, word_counts = (
            cache_rows[np.repeat(is_exact, word_counts)],
            word_counts * is_exact,
        )
        count_columns = ("n_a", "n_b", "n_groups", "n_links")
        return {
            **{
                name: sum_by_group(
                    self._known[name].to_numpy()[cache_rows], word_counts
                )
                for name in count_columns
            },
            "groups": join_by_group(
                self._known["groups"].take(cache_rows), word_counts, ";"
            ),
            "links": to_bytes_and_offsets(self._known["links"].take(cache_rows))[
                0
            ].view(np.int64),
        }

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index in the cache, aligning and caching any new words.

        Eviction keeps the oldest entries, since frequent words tend to be seen first.
        """
        while self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        dict_encoded = words.dictionary_encode()
        cache_rows = (
            pc.index_in(dict_encoded.dictionary, self._known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        if len(misses := np.flatnonzero(cache_rows < 0)):
            cache_rows[misses] = len(self._known) + np.arange(len(misses))
            aligned = self._align_words(dict_encoded.dictionary.take(misses))
            self._known = pa.concat_batches([self._known, aligned])
        return cache_rows[dict_encoded.indices.to_numpy()]

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encoded_a = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        encoded_b = self._b.encode([text[1:] for text in texts], num_threads=1)
        encodings = [
            pa.array(ids, pa.list_(pa.int64())) for ids in (encoded_a, encoded_b)
        ]
        is_exact = np.ones(len(words), bool)
        for encoded, vocab in zip(encodings, self.token_bytes):
            decoded = join_by_group(
                vocab.take(encoded.flatten()), encoded.value_lengths().to_numpy(), b""
            )
            is_exact &= np.asarray(pc.equal(decoded, words))

        # Find the end offset of each token, link and group in the concatenated words that round-trip.
        token_ids = [
            encoded.filter(is_exact).flatten().to_numpy() for encoded in encodings
        ]
        token_ends = [
            counts_to_offsets(pc.binary_length(vocab).to_numpy()[ids])[1:]
            for ids, vocab in zip(token_ids, self.token_bytes)
        ]
        link_ends, end_counts = np.unique(
            np.concatenate(token_ends), return_counts=True
        )
        group_ends = link_ends[end_counts == 2]
        word_ends = counts_to_offsets(pc.binary_length(words).to_numpy() * is_exact)[1:]
        a_ids, b_ids = (
            ids[np.searchsorted(ends, link_ends)]
            for ids, ends in zip(token_ids, token_ends)
        )
        joined_ids = (
            join_by_group(
                self._decimals.take(ids), _count_nested_spans(ends, group_ends), ","
            )
            for ids, ends in zip(token_ids, token_ends)
        )
        n_groups = _count_nested_spans(group_ends, word_ends)
        n_links = _count_nested_spans(link_ends, word_ends)
        return pa.record_batch(
            {
                "word": words,
                "is_exact": is_exact,
                "n_a": _count_nested_spans(token_ends[0], word_ends),
                "n_b": _count_nested_spans(token_ends[1], word_ends),
                "n_groups": n_groups,
                "n_links": n_links,
                "groups": join_by_group(
                    pc.binary_join_element_wise(*joined_ids, "|"), n_groups, ";"
                ),
                "links": binary_array(
                    b_ids << ID_BITS | a_ids, 8 * counts_to_offsets(n_links)
                ),
            }
        )


def _count_nested_spans(inner_ends: np.ndarray, outer_ends: np.ndarray) -> np.ndarray:
    """Count the inner spans that end within each outer span."""
    return np.diff(
        np.searchsorted(inner_ends, outer_ends, side="right"), prepend=0
    ).astype(np.int32)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split it into words with their leading spaces.

    Return the words and the word count of each text.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + counts_to_offsets(is_non_empty)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (0x21 <= prev_byte) & (prev_byte <= 0x7E) | (
        0xC3 <= lead_byte
    ) & (lead_byte <= 0xDF)
    # Don't split off a trailing space: B gets words without their leading space and would emit nothing.
    is_boundary[offsets[1:][is_non_empty] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))
