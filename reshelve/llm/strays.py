"""Exact similarity search for outliers: members of a large group of sets that do not match the group's anchor.

Each member is represented by its differences, the few shingles in its symmetric difference with the anchor. At a
threshold of t percent, define its cost as (100 + t) * differences - (100 - t) * size. Two members match if and only if

    2 * (100 + t) * shared differences >= the sum of their costs.

Members that share no difference are less similar to each other than to the anchor, so an outlier shares at least one
with every set it matches. The rarest shared difference bounds their overlap, which prunes members before pairs are
generated (the positional filter of Xiao, Wang, Lin and Yu, 2008). After pruning, each difference takes
outliers * members comparisons, split into tiles of bounded size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.storage.scratch import materialize


def _explode_differences(members: DataFrame, min_percent: int) -> DataFrame:
    """Deduplicate members and explode them to one row per ``difference``.

    A duplicated member is an outlier (``stray``) only if all of its rows are flagged as one.
    """
    cost = (100 + min_percent) * F.size("differences").cast("long") - (
        100 - min_percent
    ) * F.col("size")
    deduplicated = members.groupBy("anchor", "set_id").agg(
        F.bool_and("stray").alias("stray"),
        F.first(cost).alias("cost"),
        F.first("differences").alias("differences"),
    )
    exploded = deduplicated.select(
        "anchor",
        "set_id",
        "stray",
        "cost",
        F.explode("differences").alias("difference"),
    )
    return exploded.withColumn("difference", F.xxhash64("anchor", "difference"))


def _shared_outlier_differences(postings: DataFrame) -> DataFrame:
    """Materialize member (``holders``) and outlier (``strays``) counts for each difference that an outlier shares."""
    counts = postings.groupBy("difference").agg(
        F.count("*").alias("holders"), F.count_if("stray").alias("strays")
    )
    return materialize(counts.filter("holders > 1 and strays > 0"))


def _best_partner_bounds(eligible: Column) -> Column:
    return F.struct(
        F.min(F.when(eligible, F.col("cost"))).alias("cost"),
        F.max(F.when(eligible, F.col("spare"))).alias("spare"),
    )


def _filter_candidates(postings: DataFrame, min_percent: int) -> DataFrame:
    """Apply the positional filter and materialize the remaining postings.

    A posting is kept if its member could match another with which it shares no rarer difference. ``spare`` is the
    maximum cost that the other member can have.
    """
    frequency_window = Window.partitionBy("anchor", "set_id").orderBy(
        F.desc("holders"), "difference"
    )
    max_partner_cost = 2 * (100 + min_percent) * F.row_number().over(
        frequency_window
    ).cast("long") - F.col("cost")
    ranked = materialize(
        postings.select(
            "difference", "set_id", "stray", "cost", max_partner_cost.alias("spare")
        )
    )
    bounds = ranked.groupBy("difference").agg(
        _best_partner_bounds(F.lit(True)).alias("of_all"),
        _best_partner_bounds(F.col("stray")).alias("of_strays"),
    )
    bounds = materialize(
        bounds.filter(
            "of_all.spare >= of_strays.cost and of_strays.spare >= of_all.cost"
        )
    )
    partner_bounds = F.when(F.col("stray"), F.col("of_all")).otherwise(
        F.col("of_strays")
    )
    within_bounds = (F.col("spare") >= partner_bounds["cost"]) & (
        partner_bounds["spare"] >= F.col("cost")
    )
    return materialize(
        ranked.join(bounds, "difference")
        .filter(within_bounds)
        .select("difference", "set_id", "stray")
    )


def _pair_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    """For each difference, pair every block of outliers with every block of members, producing one tile per pair."""
    n_rows, n_columns = (
        F.ceil(F.col(name) / block_size) for name in ("strays", "holders")
    )
    row, column = (
        F.pmod(F.xxhash64("set_id"), n_blocks) for n_blocks in (n_rows, n_columns)
    )
    column_tiles = F.sequence(column, (n_rows - 1) * n_columns + column, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiled = postings.withColumn(
        "tile",
        F.explode(
            F.when(F.col("stray"), F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    return tiled.select(F.xxhash64("difference", "tile").alias("tile"), "set_id")


def assign_outlier_tiles(
    members: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Assign sets (``set_id``) to tiles so that each outlier shares a ``tile`` with every member it matches.

    ``members`` has the columns ``anchor`` (the group's reference set), ``set_id``, ``size``, ``differences`` and
    ``stray`` (the outlier flag). A tile holds at most about two blocks. The joins are against materialized tables, so
    adaptive query execution can split a skewed ``difference`` key across many tasks.
    """
    postings = _explode_differences(members, min_percent)
    shared_counts = _shared_outlier_differences(postings)
    if not shared_counts.isEmpty():
        postings = _filter_candidates(
            postings.join(shared_counts, "difference"), min_percent
        )
        shared_counts = _shared_outlier_differences(postings)
    return _pair_blocks(postings.join(shared_counts, "difference"), block_size)
