"""Exact joins on edit distance, which counts inserted, deleted and substituted code points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join
from reshelve.storage.scratch import materialize

# Maximum right-side rows per (half, block) key for a direct join. Keys with more rows use deletion variants instead.
MAX_DIRECT_PARTNERS = 64


def find_closest_entry(
    texts: DataFrame, column: str, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Match each distinct string to its closest entry in a small, single-column dictionary.

    Adds ``suggestion`` and ``distance`` columns, both null if no entry is within ``max_distance``. Ties resolve to the
    entry that sorts first. Each string is compared only with entries whose length is within ``max_distance`` of its own.
    """
    entries = dictionary.toDF("suggestion").dropna().distinct()
    entry_length = F.length("suggestion")
    entries_by_length = entries.withColumn(
        "_length",
        F.explode(F.sequence(entry_length - max_distance, entry_length + max_distance)),
    )
    candidates = lookup_join(
        texts.withColumn("_length", F.length(column)), entries_by_length, "_length"
    )
    candidates = candidates.withColumn(
        "distance", F.levenshtein(column, "suggestion", max_distance)
    )
    nearest = F.min(
        F.when(F.col("distance") >= 0, F.struct("distance", "suggestion"))
    ).alias("nearest")
    best_matches = candidates.groupBy(*texts.columns).agg(nearest)
    return best_matches.select(*texts.columns, "nearest.suggestion", "nearest.distance")


def _deletion_variants(
    texts: DataFrame, block: str, column: str, handle: str
) -> DataFrame:
    """Return hashes of each string and its single-code-point deletions, with the row ID column ``handle``."""
    text = F.col(column)
    positions = texts.withColumn("_at", F.explode(F.sequence(F.lit(0), F.length(text))))
    variant = F.concat(F.left(text, F.col("_at")), F.substr(text, F.col("_at") + 2))
    return positions.select(handle, F.xxhash64(block, variant).alias("_variant"))


def _pairs_by_deletion_variants(
    left: DataFrame, right: DataFrame, block: str, left_text: str, right_text: str
) -> DataFrame:
    """Return candidate pairs within a block whose hashes match after deleting at most one code point from each string.

    This produces few false positives even for very similar strings, but shuffles one row per code point.
    """
    left = materialize(left.withColumn("_left", F.xxhash64(block, left_text)))
    right = materialize(right.withColumn("_right", F.xxhash64(block, right_text)))
    # Force a sort-merge join: Spark estimates size from the rows before the explode and might broadcast the variants.
    right_variants = _deletion_variants(right, block, right_text, "_right").hint(
        "merge"
    )
    candidates = _deletion_variants(left, block, left_text, "_left").join(
        right_variants, "_variant"
    )
    pairs = (
        candidates.drop("_variant")
        .distinct()
        .join(left, "_left")
        .join(right, ["_right", block])
    )
    return pairs.drop("_left", "_right")


def _explode_halves(texts: DataFrame, block: str, column: str) -> DataFrame:
    """Explode each string into rows holding its prefix and suffix in ``_half``.

    The longer string in a pair determines the half length, so each string is also split as if it were one code point
    longer. Half lengths are rounded down to even numbers, which makes both splits identical for most strings.
    """
    text, length = F.col(column), F.length(column)
    quarter_lengths = F.sequence(F.floor(length / 4), F.floor((length + 1) / 4))
    exploded = texts.filter(F.col(block).isNotNull() & text.isNotNull()).withColumn(
        "_quarter", F.explode(quarter_lengths)
    )
    half_length = 2 * F.col("_quarter").cast("int")
    return exploded.withColumn(
        "_half",
        F.explode(F.array(F.left(text, half_length), F.right(text, half_length))),
    ).drop("_quarter")


def _split_skewed_halves(
    halves: DataFrame, skewed_keys: DataFrame, keys: list[str], **join_options
) -> tuple[DataFrame, DataFrame]:
    """Return the non-skewed rows of ``halves`` and the deduplicated source rows with a half in ``skewed_keys``."""
    joined = lookup_join(halves, skewed_keys, keys, stored=True, **join_options)
    is_skewed = F.col("_partners").isNotNull()
    return (
        joined.filter(~is_skewed).drop("_partners"),
        joined.filter(is_skewed).drop("_partners", "_half").distinct(),
    )


def join_within_one_edit(
    left: DataFrame, right: DataFrame, block: str, left_text: str, right_text: str
) -> DataFrame:
    """Join rows that share the blocking key ``block`` and are at most one edit apart, adding a ``distance`` column.

    A single edit leaves the first or last half of a string unchanged, so candidate pairs are generated by joining on
    halves and then verified by Levenshtein distance. Strings with a skewed half are joined on their deletion variants
    instead. The cost therefore scales with the number of rows and matches, regardless of block size. On each side,
    strings should be unique within a block.
    """
    left_halves = _explode_halves(materialize(left), block, left_text)
    right_halves = _explode_halves(materialize(right), block, right_text)
    keys = ["_half", block]
    key_counts = right_halves.groupBy(*keys).agg(F.count("*").alias("_partners"))
    skewed_keys = materialize(
        key_counts.filter(F.col("_partners") > MAX_DIRECT_PARTNERS)
    )
    non_skewed_left, skewed_left = _split_skewed_halves(left_halves, skewed_keys, keys)
    non_skewed_right, skewed_right = _split_skewed_halves(
        right_halves, skewed_keys, keys, counted_by="_partners"
    )

    # Force a sort-merge join: as with the deletion variants, Spark underestimates the size of the exploded halves.
    pairs_by_halves = non_skewed_left.join(non_skewed_right.hint("merge"), keys).drop(
        "_half"
    )
    candidates = pairs_by_halves.unionByName(
        _pairs_by_deletion_variants(
            skewed_left, skewed_right, block, left_text, right_text
        )
    )
    scored_pairs = candidates.withColumn(
        "distance", F.levenshtein(left_text, right_text, 1)
    )
    return scored_pairs.filter(F.col("distance") >= 0).distinct()
