"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by an aggregation and probed by a broadcast join."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is one cache line of 64-bit words, and a key sets one bit in each word of its block.
WORDS_PER_BLOCK = 8
# Cap the filter at 32 MB because it is broadcast. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 19


def flag_bloom_matches(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column, bits_per_key: float = 16
) -> DataFrame:
    """Add a ``possible`` flag for rows whose ``key_hash`` may be in ``build_df`` (0.1% false positives at 16 bits)."""
    n_blocks = min(
        max(ceil(build_df.count() * bits_per_key / (64 * WORDS_PER_BLOCK)), 1),
        MAX_BLOCKS,
    )
    block = F.pmod(key_hash, F.lit(n_blocks)).alias("_block")
    bits = (
        F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
        for bit in bits
    ]
    bloom_df = build_df.groupBy(block).agg(
        F.array(*map(F.bit_or, masks)).alias("_words")
    )
    joined_df = probe_df.select("*", block).join(
        F.broadcast(bloom_df), "_block", "left"
    )
    all_bits_set = reduce(
        and_,
        (
            F.col("_words")[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(masks)
        ),
    )
    return joined_df.withColumn(
        "possible", F.coalesce(all_bits_set, F.lit(False))
    ).drop("_block", "_words")
