"""Bloom filter that drops most non-matching rows before a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19


def bloom_filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    Uses a Bloom filter in which each key sets two bits of one word. Only the words are broadcast.
    The false positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(keys_df.schema[name].dataType) for name in key_cols)
    )
    word_index = F.expr(f"shiftrightunsigned(_hash, 12) % {num_words}")
    bitmask = "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63)))"
    hashes_by_word = keys_df.select(key_hash.alias("_hash")).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = F.broadcast(
        hashes_by_word.agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"(_bits & {bitmask}) = {bitmask}"
    )
    return (
        df.withColumn("_hash", key_hash)
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_hash")
    )
