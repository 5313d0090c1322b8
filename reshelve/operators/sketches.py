"""Sketches of key columns, stored as DataFrames so they stay distributed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join

# One block of eight 64-bit words per 32 keys: two bytes per key, with a false positive rate of about 0.1%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
# Split the filter into files of this many blocks, so file footer overhead never dominates its size.
BLOCKS_PER_FILE = 1 << 18
# Number of hash buckets in the first pass of frequent key detection.
COUNTING_BUCKETS = 1 << 14


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n_blocks).cast("long")).alias(
        "block"
    )


def _bit_positions(key: str) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(key), 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a split-block Bloom filter of the non-null keys, one row per block. Each key sets one bit per word."""
    keys = df.select(key).dropna()
    n_blocks = keys.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in _bit_positions(key)
    ]
    blocks = keys.groupBy(_block(key, n_blocks)).agg(F.array(*words).alias("bits"))
    partitioned = blocks.repartition(n_blocks // BLOCKS_PER_FILE + 1, "block")
    return partitioned.withColumn("n_blocks", F.lit(n_blocks).cast("long"))


def might_contain(
    df: DataFrame, key: str, bloom_filter: DataFrame, out_column: str
) -> DataFrame:
    """Add ``out_column``, which is false if the key is definitely not in the filter. Each key probes only one block."""
    first_block = bloom_filter.select("n_blocks").first()
    if first_block is None:
        return df.withColumn(out_column, F.lit(False))
    with_block = df.select("*", _block(key, first_block.n_blocks))
    probed = lookup_join(
        with_block, bloom_filter.drop("n_blocks"), "block", stored=True
    )
    all_set = reduce(
        and_,
        (
            F.bit_get(F.col("bits")[word], bit) == 1
            for word, bit in enumerate(_bit_positions(key))
        ),
    )
    return probed.select(
        *df.columns,
        F.coalesce(F.col(key).isNotNull() & all_set, F.lit(False)).alias(out_column)
    )


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_rows: float, out_column: str
) -> DataFrame:
    """Return the keys that occur in at least ``min_rows`` rows, with their exact count in ``out_column``.

    The first pass counts rows per hash bucket, using fixed memory and a minimal shuffle. A frequent key must be in a
    frequent bucket, so the second pass groups only the rows in those buckets and skips the long tail of rare keys.
    """
    hashed = df.select(
        *keys, F.pmod(F.xxhash64(*keys), COUNTING_BUCKETS).alias("_bucket")
    )
    frequent_buckets = (
        hashed.groupBy("_bucket")
        .count()
        .filter(F.col("count") >= min_rows)
        .select("_bucket")
    )
    # Safe to broadcast: at most COUNTING_BUCKETS integers, regardless of input size.
    candidates = hashed.join(F.broadcast(frequent_buckets), "_bucket", "left_semi")
    return (
        candidates.groupBy(*keys)
        .agg(F.count("*").alias(out_column))
        .filter(F.col(out_column) >= min_rows)
    )
