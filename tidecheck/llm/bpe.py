"""Byte-level BPE encoding and decoding of a text column, producing the same token ids as tiktoken.

No shuffle is required. Pre-tokens are deduplicated within each batch, so the transducer encodes
each only once. Token ids are stored in a binary column as little-endian unsigned 32-bit integers,
readable with ``numpy.frombuffer``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecheck.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    apply_arrow_udf,
    cache_per_worker,
)
from tidecheck.llm.columns import with_struct_fields
from tidecheck.llm.splitting import PreTokenizer
from tidecheck.llm.transducer import (
    ID_BYTES,
    MergeTransducer,
    StreamDecoder,
    token_table,
)

# Larger chunks contain more repeated pre-tokens, which makes deduplication more effective.
ENCODING_CHUNK_BYTES = 2 << 20
_IDS_PER_STEP = 1 << 16


class BatchEncoder:
    """Vectorized BPE encoder for batches of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self._split = PreTokenizer()
        self._transducer = MergeTransducer(ranks)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        pretokens, text_offsets = self._split(texts)
        dict_encoded = pretokens.dictionary_encode()
        encoded = self._transducer.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        data, byte_offsets = to_bytes_and_offsets(encoded)
        return data.view("<u4"), byte_offsets[text_offsets] // ID_BYTES


def _decode_token_ids(token_ids: pa.Array, vocab: pa.Array) -> pa.Array:
    def decode_row(packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4", len(packed or b"") // ID_BYTES)
        decoder = StreamDecoder(vocab)
        chunks = (
            ids[start : start + _IDS_PER_STEP]
            for start in range(0, len(ids), _IDS_PER_STEP)
        )
        return "".join(map(decoder.feed, chunks)) + decoder.finish()

    return pa.array(
        [decode_row(packed) for packed in token_ids.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, ranks: dict[bytes, int], and_decode: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. Null text yields no tokens; no special tokens are used.

    ``and_decode`` also adds the ``decoded`` column that ``decode`` would produce, avoiding a second
    round trip to Python.
    """
    spark = docs.sparkSession
    get_codec = cache_per_worker(
        spark, lambda ranks: (BatchEncoder(ranks), token_table(ranks)), ranks
    )

    def encode_batch(texts: pa.Array) -> dict:
        encoder, vocab = get_codec()
        ids, offsets = encoder(texts)
        fields = {
            "n_tokens": np.diff(offsets),
            "token_ids": binary_array(ids, ID_BYTES * offsets),
        }
        return (
            fields | {"decoded": _decode_token_ids(fields["token_ids"], vocab)}
            if and_decode
            else fields
        )

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if and_decode else ""
    )
    return with_struct_fields(
        docs, apply_arrow_udf(encode_batch, schema, "text", ENCODING_CHUNK_BYTES)
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null ids decode to an empty string.

    Unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_vocab = cache_per_worker(df.sparkSession, token_table, ranks)

    def decode_batch(token_ids: pa.Array) -> dict:
        return {"decoded": _decode_token_ids(token_ids, get_vocab())}

    return with_struct_fields(
        df, apply_arrow_udf(decode_batch, "decoded string", "token_ids")
    )
