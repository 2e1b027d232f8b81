"""Token IDs match tiktoken, round-trip to text, and are sharded in a seeded shuffle order."""

import codecs
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    assign_random_ids,
)
from tests.support import create_df
from tidecheck.llm.bpe import BatchEncoder, decode, encode
from tidecheck.llm.training_order import (
    permute,
    read_sequences,
    shard_name,
    write_training_shards,
)
from tidecheck.llm.transducer import MergeTransducer, StreamDecoder, token_table
from tidecheck.llm.vocabulary import load_ranks
from tidecheck.session import using_settings

EDGE_CASE_FRAGMENTS = [
    *"' stmd\n\t\xa0\x85\x1c é1²!中😀\x00",
    "re",
    "ve",
    "ll",
    "  ",
    "'",
    "=" * 9,
]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return BatchEncoder(ranks)


def assert_matches_tiktoken(encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [brute_force.tokenizer().encode_ordinary(text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, texts):
    assert_matches_tiktoken(encoder, texts)


def test_encoder_matches_tiktoken_across_unicode_ranges(encoder):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x34000, 11),
    ]
    assert_matches_tiktoken(
        encoder, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_state_cache_eviction_does_not_change_token_ids(ranks):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("thean", k=rng.randrange(1, 60))) for _ in range(200)]
    packed = MergeTransducer(ranks, most_states=64).encode(
        pa.array(pieces, pa.binary())
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()]
    assert actual == [
        brute_force.tokenizer().encode_ordinary(piece) for piece in pieces
    ]


@pytest.mark.parametrize("most_states", [300, 1 << 18])
def test_transducer_matches_tiktoken_on_skewed_piece_lengths(ranks, most_states):
    rng = random.Random(8)
    pieces = [
        "".join(rng.choices("thean", k=size)) for size in [*range(1, 60), 3000, 9000]
    ]
    packed = MergeTransducer(ranks, most_states).encode(pa.array(pieces, pa.binary()))
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()]
    assert actual == [
        brute_force.tokenizer().encode_ordinary(piece) for piece in pieces
    ]


@pytest.mark.parametrize(
    "unit", [b"a", b"=", b"the", "中".encode(), b"internationalisation"]
)
def test_lookahead_is_bounded_regardless_of_piece_length(ranks, unit):
    transducer = MergeTransducer(ranks)
    pending = b""
    max_token_length = max(map(len, ranks))
    for byte in unit * 500:
        _, pending = transducer.transition(pending, byte)
        assert len(pending) <= 3 * max_token_length


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xe4\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_stream_decoder_matches_incremental_utf8_decoder(chunks):
    decoder = StreamDecoder(token_table({bytes([byte]): byte for byte in range(256)}))
    reference_decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        assert decoder.feed(
            np.array(list(chunk), np.uint32)
        ) == reference_decoder.decode(chunk)
    assert decoder.finish() == reference_decoder.decode(b"", final=True)


def test_dataframe_encode_decode_round_trip(spark, ranks):
    texts = assign_random_ids(
        random.Random(6), [" ".join(random_words(random.Random(6), 400_000))]
    )
    for doc_id, row in collect_by_id(
        decode(encode(documents(spark, texts), ranks), ranks)
    ).items():
        expected = brute_force.tokenizer().encode_ordinary(texts[doc_id] or "")
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert (row["n_tokens"], row["decoded"]) == (len(expected), texts[doc_id] or "")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_decorrelates_neighbours_and_depends_on_key():
    slots_a, slots_b = (permute(np.arange(5000), 5000, key) for key in "ab")
    for a, b in [
        (slots_a, slots_b),
        (slots_a, np.arange(5000)),
        (slots_a[1:], slots_a[:-1]),
    ]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05


def test_shards_contain_each_token_once_and_reads_can_resume(spark, ranks, tmp_path):
    rng = random.Random(7)
    rows = [(n, " ".join(random_words(rng, rng.randrange(80)))) for n in range(40)]
    rows += [rows[0], (0, "a tied id"), *((None, text) for text in EDGE_CASE_TEXTS)]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    size_options = {"sequence_length": 64, "sequences_per_shard": 25}
    output_dir = str(tmp_path / "one folder")
    rerun_dir = str(tmp_path / "again")
    index = sorted(
        write_training_shards(docs_df, ranks, output_dir, **size_options).collect()
    )
    sequences = list(read_sequences(output_dir))

    assert [row.slot for row in index] == list(range(len(sequences)))
    for row in index:
        shard_bytes = (tmp_path / "one folder" / shard_name(row.shard)).read_bytes()
        assert brute_force.sha256(shard_bytes[row.byte_offset :][:128]) == row.sha256
    unshuffled_index = sorted(index, key=lambda row: row.sequence_no)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == len(ranks)) + 1
    )
    decoded = Counter(
        brute_force.tokenizer().decode(ids[:-1].tolist()) for ids in encoded_docs
    )
    assert decoded == Counter(text or "" for _, text in rows) and not len(remainder)
    assert unshuffled_index != index

    for slot in (1, 25, 60, len(sequences), len(sequences) + 99):
        assert np.array_equal(list(read_sequences(output_dir, slot)), sequences[slot:])
    rerun_index_df = write_training_shards(
        docs_df.repartition(5), ranks, rerun_dir, waves=1, **size_options
    )
    assert sorted(rerun_index_df.collect()) == index
    with pytest.raises(FileExistsError):
        write_training_shards(docs_df, ranks, output_dir)


def reference_slot(position: int, count: int, key: str) -> int:
    """Apply six Feistel rounds with the SplitMix64 finaliser, cycle-walking until in range."""
    half_modulus = 2 ** max(1, -(-(count - 1).bit_length() // 2))
    round_keys = hashlib.shake_128(key.encode()).digest(48)
    left, right = divmod(position, half_modulus)
    for round_no in range(6):
        value = (
            right
            + int.from_bytes(round_keys[8 * round_no : 8 * round_no + 8], "little")
        ) % 2**64
        for shift, factor in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            value = (value ^ value >> shift) * factor % 2**64
        left, right = right, left ^ value % half_modulus
    slot = left * half_modulus + right
    return slot if slot < count else reference_slot(slot, count, key)


def test_multiple_shards_per_task_match_reference_packing(spark, ranks, tmp_path):
    rng = random.Random(9)
    rows = [(n, " ".join(random_words(rng, rng.randrange(60)))) for n in range(50)]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    bucketed_rows = docs_df.selectExpr(
        "pmod(xxhash64('k', doc_id, text), 262144)", "*"
    ).collect()
    encoded = (
        brute_force.tokenizer().encode_ordinary(text)
        for *_, text in sorted(bucketed_rows)
    )
    stream = [token for ids in encoded for token in [*ids, len(ranks)]]
    sequences = np.array(stream + [len(ranks)] * (-len(stream) % 32), "<u2").reshape(
        -1, 32
    )
    order = np.argsort(
        [reference_slot(n, len(sequences), "k") for n in range(len(sequences))]
    )

    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_training_shards(docs_df, ranks, str(tmp_path / "out"), "k", 32, 3)
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("out/*.bin"))]
    assert shards == [
        sequences[order[n : n + 3]].tobytes() for n in range(0, len(order), 3)
    ]
    assert len(list(tmp_path.glob("out/index/*.parquet"))) == 6 < len(shards) / 5
