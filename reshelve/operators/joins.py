"""Skew-tolerant many-to-one joins shared by all jobs.

Hot keys are common in legacy data: a catch-all record, a placeholder barcode, one huge report file, or null.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.operators.tuning import (
    array_literal,
    fits_broadcast,
    estimate_source_bytes,
)
from reshelve.storage.scratch import materialize

# Minimum row count for a hot key. No key outside the top MAX_HOT_KEYS can account for more than 0.1% of the rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
# Approximate amount of input to sample for hot key detection.
SAMPLE_BYTES = 64 << 20
MIN_SAMPLE_FRACTION = 1e-6
# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

_SALT_COLUMN = "_salt"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Sample the key columns and return a mapping of key hash to sample count for the most frequent keys."""
    fraction = max(
        MIN_SAMPLE_FRACTION,
        min(1.0, SAMPLE_BYTES / max(1, estimate_source_bytes(rows))),
    )
    counts_df = (
        rows.select(F.xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= max(2.0, HOT_KEY_ROWS * fraction))
    return dict(hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with each hot key split into salt buckets, replicating only those keys' lookup rows, once per bucket.

    Buckets are allocated by key frequency, so the lookup grows by at most a few rows per partition. The salt is a row
    hash rather than a random number, so partitioning is deterministic across task retries.
    """
    total_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = [
        ceil(total_salts * count / sum(hot_keys.values()))
        for count in hot_keys.values()
    ]
    salt_count_by_key = F.map_from_arrays(
        array_literal(list(hot_keys), "bigint"), array_literal(salt_counts, "int")
    )
    key_hash = F.xxhash64(*keys)
    num_salts = F.when(key_hash.isin(*hot_keys), salt_count_by_key[key_hash]).otherwise(
        1
    )
    salted_df = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), num_salts))
    replicated_lookup_df = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _salted_join_by_counts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    count_column: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to a lookup, using the per-key row counts in its ``count_column`` to choose which keys to salt."""
    hot_keys_df = lookup.filter(F.col(count_column) >= HOT_KEY_ROWS).select(
        F.xxhash64(*keys), count_column
    )
    hot_keys = dict(
        hot_keys_df.orderBy(F.desc(count_column)).limit(MAX_HOT_KEYS).collect()
    )
    return (
        salted_join(rows, lookup, keys, how, hot_keys, spread_by)
        if hot_keys
        else rows.join(lookup, keys, how)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    stored: bool = False,
    typical_rows: DataFrame | None = None,
    counted_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast only if its source files are small. A lookup derived from large files is materialized and
    measured again, because aggregates such as duplicate barcodes are often tiny, which avoids shuffling ``rows``.
    Otherwise both sides are shuffled with hot keys salted. This call therefore triggers Spark jobs unless the inputs
    are small. Callers must materialize a lookup with far more rows than its source files to keep the estimate valid.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``spread_by`` names the column hashed for the salt,
    which should vary within a key; by default all columns are hashed. ``stored`` skips materialization when the lookup
    has as many rows as a table already on disk, since rewriting it would not improve the estimate. ``typical_rows`` is
    sampled for hot keys instead of ``rows``; pass it if ``rows`` is streaming or expensive to recompute. If the lookup
    is an aggregate of ``rows``, including null keys, ``counted_by`` names its per-key row count column, which is used
    to find hot keys without scanning ``rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be a {how} join")
    if any(
        rows.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The join keys {keys} must have the same types on both sides, so that they hash alike"
        )

    can_broadcast = fits_broadcast(lookup)
    if not can_broadcast and not stored:
        lookup = materialize(lookup)
        can_broadcast = fits_broadcast(lookup)
    if can_broadcast:
        joined_df = rows.join(F.broadcast(lookup), keys, how)
    elif counted_by:
        joined_df = _salted_join_by_counts(
            rows,
            lookup,
            keys,
            how,
            counted_by,
            [spread_by] if spread_by else rows.columns,
        )
    elif spread_by not in keys and (
        hot_keys := find_hot_keys(rows if typical_rows is None else typical_rows, keys)
    ):
        joined_df = salted_join(
            rows,
            lookup,
            keys,
            how,
            hot_keys,
            [spread_by] if spread_by else rows.columns,
        )
    else:
        joined_df = rows.join(lookup, keys, how)
    return joined_df.select(*rows.columns, *joined_df.columns[len(rows.columns) :])


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key is in ``keys_df``. A small key set avoids shuffling the table."""
    return lookup_join(table, keys_df.select(*keys).distinct(), keys, "left_semi")


def flag_matches(
    rows: DataFrame, column: str, keys: DataFrame, flag: str, **join_options
) -> DataFrame:
    """Add a boolean ``flag`` indicating whether ``column`` is in ``keys``, a single column of distinct values."""
    flagged_keys_df = keys.toDF(column).withColumn(flag, F.lit(True))
    return lookup_join(rows, flagged_keys_df, column, **join_options).withColumn(
        flag, F.col(flag).isNotNull()
    )
