"""Prefilter rows that cannot match a join, without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
_MOST_WORDS = 1_000_000


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, comparing on the columns of ``keys``.

    The keys are broadcast as a size-capped Bloom filter, with three bits per key in a single 64-bit word. The false
    positive rate is about 1% and rises beyond four million keys, so the candidates still need an exact check.
    ``keys`` is counted eagerly and read again later, so it should be materialized or cheap to recompute.
    """
    keys = keys.select(
        [col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = xxhash64(*keys.columns)
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_idx = pmod(shiftright(key_hash, 18), lit(n_words))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(is_candidate).select(df.columns), probed.where(
        ~is_candidate
    ).select(df.columns)
