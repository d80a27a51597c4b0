"""A Bloom filter semi-join that allows false positives and so needs only two bytes per key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.joins import get_broadcast_limit

# Blocked Bloom filter: a key sets one bit in each of its block's eight words (Putze et al., 2007).
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * (len(_WORD_COLUMNS) + 2)

# The false positive rate is about 0.1% at the target keys per block, and 50% at the maximum.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 160


def bloom_semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    expected_keys: int,
    unless: Column | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives.

    ``expected_keys`` is the approximate number of keys in ``keys_df``. Rows that satisfy ``unless``
    are always kept. ``df`` is not shuffled: the filter is a table of blocks sized to fit the
    broadcast limit. If too many keys are expected for that, ``df`` is returned unfiltered. The join
    key must have the same type on both sides.
    """
    max_blocks = get_broadcast_limit(df.sparkSession) // _BLOCK_BYTES
    num_blocks = min(math.ceil((expected_keys + 1) / _KEYS_PER_BLOCK), max_blocks)
    if expected_keys >= num_blocks * _MOST_KEYS_PER_BLOCK:
        return df
    block = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(num_blocks))
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    # Repartition first: with many tasks, each rarely has two keys in the same block, so partial
    # aggregation would shuffle eight words per key.
    partitioned = keys_df.select(key).repartition(block)
    bloom_filter = partitioned.groupBy(block.alias("_block")).agg(
        *(F.bit_or(masks[w]).alias(w) for w in masks)
    )
    might_contain = F.least(
        *(F.zeroifnull(word).bitwiseAND(masks[word]) != 0 for word in masks)
    )
    probed = df.withColumn("_block", block).join(
        F.broadcast(bloom_filter), "_block", "left"
    )
    return probed.filter(
        might_contain if unless is None else unless | might_contain
    ).drop("_block", *_WORD_COLUMNS)
