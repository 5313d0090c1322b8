"""Exact best-match search over word sets by Jaccard similarity, without an all-pairs comparison.

Two strategies together cover all pairs.

*Subset enumeration.* Two similar sets become equal after dropping a few words from each. All such subsets are
enumerated for short sets. Among the right sets that produce a subset, only the smallest can be the best match through
that subset, so they are reduced to that one before the join. The cost is linear regardless of word frequency.

*Prefix filtering.* Long sets have too many subsets, so only those that drop the rarest words are enumerated. This finds
a good match within any cluster of near-duplicates. A better match must then share several of the set's rare words.
Positional filters (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008) prune the
candidates, and ids are joined on signatures of up to four rare words, which are selective even if no single word is.
"""

from itertools import combinations, count
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join
from reshelve.operators.shaping import union_all
from reshelve.operators.tuning import array_literal
from reshelve.storage.scratch import materialize

# A set is short if it has at most this many subsets to enumerate and few enough words to fit in a bit mask.
MAX_SUBSETS = 64
MAX_SHORT_WORDS = 30
# Signatures use as many words as possible, up to four, without exceeding this many signatures per set.
MAX_SIGNATURES = 512
MAX_SIGNATURE_WORDS = 4
_ROUNDING_SLACK = 1e-9


def _min_overlap(size: int, threshold: float) -> int:
    return ceil(size * threshold - _ROUNDING_SLACK)


def _max_dropped_words(threshold: float) -> Column:
    return (
        F.size("words") - F.ceil(F.size("words") * threshold - _ROUNDING_SLACK)
    ).cast("int")


def _max_short_set_size(threshold: float) -> int:
    def count_subsets(size: int) -> int:
        return sum(
            comb(size, subset_size)
            for subset_size in range(_min_overlap(size, threshold), size + 1)
        )

    return next(
        size
        for size in count(1)
        if size == MAX_SHORT_WORDS or count_subsets(size + 1) > MAX_SUBSETS
    )


def _jaccard(shared: Column, left_size: Column, right_size: Column) -> Column:
    return shared / (left_size + right_size - shared)


def _explode_subsets(sets: DataFrame, max_size: int, threshold: float) -> DataFrame:
    masks_by_size = [
        [
            sum(1 << index for index in indices)
            for subset_size in range(_min_overlap(size, threshold), size + 1)
            for indices in combinations(range(size), subset_size)
        ]
        for size in range(max_size + 1)
    ]
    masks = F.get(array_literal(masks_by_size, "array<int>"), F.size("words"))
    subset = F.filter("words", lambda _, index: F.bit_get("mask", index) == 1)
    return (
        sets.withColumn("mask", F.explode(masks))
        .withColumn("subset", subset)
        .drop("mask")
    )


def _explode_suffixes(ranked: DataFrame, threshold: float) -> DataFrame:
    exploded = ranked.withColumn(
        "dropped", F.explode(F.sequence(F.lit(0), _max_dropped_words(threshold)))
    )
    return exploded.withColumn(
        "subset", F.slice("words", F.col("dropped") + 1, F.size("words"))
    ).drop("dropped")


def _pairs_by_subset(subsets: DataFrame) -> DataFrame:
    """Match each left subset to the smallest right set that produces it, with a lower bound on their similarity."""
    keyed = subsets.select(
        "is_left",
        "id",
        F.size("words").alias("size"),
        F.size("subset").alias("shared"),
        F.array_join("subset", " ").alias("subset"),
    )
    by_subset = keyed.filter("not is_left").groupBy("subset")
    smallest_sets = materialize(
        by_subset.agg(F.min(F.struct("size", "id")).alias("partner"))
    )
    similarity = _jaccard(F.col("shared"), F.col("size"), F.col("partner.size"))
    pairs = lookup_join(
        keyed.filter("is_left"),
        smallest_sets,
        "subset",
        "inner",
        spread_by="id",
        stored=True,
    )
    return pairs.select(
        "id", F.col("partner.id").alias("match_id"), similarity.alias("similarity")
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    words = sets.select("is_left", "id", F.explode("words").alias("word"))
    with_counts = lookup_join(
        words, words.groupBy("word").count(), "word", spread_by="id"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return with_counts.groupBy("is_left", "id").agg(sorted_words.alias("words"))


def _signature_length(match_size: Column, threshold: float) -> Column:
    """Return a right set's signature length, limited by its largest possible match, which has the most signatures."""
    min_overlap = F.ceil(match_size * threshold - _ROUNDING_SLACK)
    max_dropped = F.floor(match_size / threshold) - match_size
    length = F.lit(1)
    for n_words in range(2, MAX_SIGNATURE_WORDS + 1):
        drop_limit = next(
            dropped
            for dropped in count()
            if comb(dropped + 1 + n_words, n_words) > MAX_SIGNATURES
        )
        length = F.when(
            (max_dropped <= drop_limit) & (min_overlap >= n_words), n_words
        ).otherwise(length)
    return length


def _explode_signatures(
    df: DataFrame, pos_column: str, dropped: Column, threshold: float
) -> DataFrame:
    """Return one row per ``signature`` that starts with the word at the position in ``pos_column``.

    If a match lacks at most ``dropped`` of a set's words, the n-th rarest shared word is among its first dropped + n.
    """
    length = _signature_length(F.col("match_size"), threshold)
    df = df.withColumns(
        {
            "last": F.col(pos_column),
            "dropped": dropped,
            "length": length,
            "signature": F.xxhash64("word"),
        }
    )
    for n_words in range(1, MAX_SIGNATURE_WORDS):
        next_positions = F.when(
            F.col("length") > n_words,
            F.sequence(F.col("last") + 1, F.col("dropped") + n_words),
        )
        df = df.withColumn("last", F.explode_outer(next_positions))
        df = df.withColumn("signature", F.xxhash64("signature", F.get("words", "last")))
    return df


def candidate_pairs(
    ranked: DataFrame, found: DataFrame, longest_short: int, threshold: float
) -> DataFrame:
    """Return the (``id``, ``match_id``) pairs that involve a long set and could improve on the matches in ``found``."""
    prefix = F.posexplode(F.slice("words", 1, _max_dropped_words(threshold) + 1))
    postings = ranked.filter("not is_left").select(
        F.col("id").alias("match_id"),
        "words",
        F.size("words").alias("match_size"),
        prefix.alias("match_at", "word"),
    )
    left_sets = (
        ranked.filter("is_left")
        .join(found.select("id", "similarity"), "id", "left")
        .fillna({"similarity": 0.0})
    )
    probes = left_sets.filter("similarity < 1").select(
        "id", "words", "similarity", prefix.alias("at", "word")
    )

    # Two sets can overlap only from their rarest shared word onward. This upper bound depends only on sizes and
    # positions, so whole groups of candidates are pruned before any pairs are generated.
    group_keys = ["match_size", "match_at"]
    size = F.size("words")
    match_size = F.col("match_size")
    bound = _jaccard(
        F.least(size - F.col("at"), match_size - F.col("match_at")), size, match_size
    )
    candidates = lookup_join(
        probes,
        postings.select("word", *group_keys).distinct(),
        "word",
        "inner",
        spread_by="id",
    ).filter(
        (bound >= threshold)
        & (bound > F.col("similarity"))
        & (F.greatest(size, match_size) > longest_short)
    )
    min_similarity = F.greatest("similarity", F.lit(threshold))
    min_overlap = F.ceil(
        min_similarity / (1 + min_similarity) * (size + match_size) - _ROUNDING_SLACK
    ).cast("int")
    join_keys = ["signature", *group_keys]
    left_signatures = materialize(
        _explode_signatures(candidates, "at", size - min_overlap, threshold).select(
            *join_keys, "id"
        )
    )
    right_signatures = materialize(
        _explode_signatures(
            postings, "match_at", _max_dropped_words(threshold), threshold
        ).select(*join_keys, "match_id")
    )
    pairs = lookup_join(
        left_signatures,
        right_signatures,
        join_keys,
        "inner",
        spread_by="id",
        stored=True,
    )
    return pairs.select("id", "match_id")


def _with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = joined = materialize(pairs.distinct())
    for side_filter, key, words_column in (
        ("is_left", "id", "words"),
        ("not is_left", "match_id", "match_words"),
    ):
        words_by_id = (
            sets.filter(side_filter).select("id", "words").toDF(key, words_column)
        )
        joined = lookup_join(
            joined, words_by_id, key, "inner", stored=True, typical_rows=pairs
        )
    similarity = _jaccard(
        F.size(F.array_intersect("words", "match_words")),
        F.size("words"),
        F.size("match_words"),
    )
    return joined.select("id", "match_id", similarity.alias("similarity"))


def _select_best_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    sort_key = F.struct(-F.col("similarity"), "match_id")
    return (
        pairs.filter(F.col("similarity") >= threshold)
        .groupBy("id")
        .agg(
            F.min_by("match_id", sort_key).alias("match_id"),
            F.max("similarity").alias("similarity"),
        )
    )


def find_most_similar_sets(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return the right ``match_id`` with the highest ``similarity`` for each left ``id``, if it meets the threshold.

    Both inputs must have a unique ``id`` and ``words``, a sorted array of distinct words without spaces.
    """
    combined = union_all(
        [
            left.withColumn("is_left", F.lit(True)),
            right.withColumn("is_left", F.lit(False)),
        ]
    )
    sets = materialize(
        combined.groupBy("is_left", "words").agg(F.min("id").alias("id"))
    ).filter(F.size("words") > 0)

    max_short_size = _max_short_set_size(threshold)
    ranked = materialize(
        _sort_words_by_frequency(
            sets.filter(F.size("words") >= _min_overlap(max_short_size + 1, threshold))
        )
    )
    subsets = union_all(
        [
            _explode_subsets(sets, max_short_size, threshold),
            _explode_suffixes(ranked, threshold),
        ]
    )
    subset_matches = materialize(
        _select_best_matches(_pairs_by_subset(subsets), threshold)
    )
    prefix_matches = _with_similarity(
        candidate_pairs(ranked, subset_matches, max_short_size, threshold), ranked
    )
    best_matches = _select_best_matches(
        union_all([subset_matches, prefix_matches]), threshold
    )

    best_by_words = (
        sets.filter("is_left")
        .join(best_matches, "id")
        .select("words", "match_id", "similarity")
    )
    return lookup_join(left, best_by_words, "words", "inner", spread_by="id").drop(
        "words"
    )
