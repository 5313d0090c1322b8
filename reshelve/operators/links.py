"""Maintain referential integrity when rows are merged, inserted and deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.config import NO_ID
from reshelve.operators.graph import resolve_pointers
from reshelve.operators.joins import lookup_join
from reshelve.operators.screening import count_by_key, reject


def _select_id_as(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col("id").alias(column))


def filter_by_parent_ids(
    children_df: DataFrame, foreign_key: str, parents_df: DataFrame, **join_options
) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches a parent ``id``."""
    return lookup_join(
        children_df,
        _select_id_as(parents_df, foreign_key),
        foreign_key,
        "left_semi",
        **join_options
    )


def cascade_delete(
    children_df: DataFrame, foreign_key: str, deleted_df: DataFrame, **join_options
) -> DataFrame:
    """Drop the children of the parents in ``deleted_df``. Rows with a null or unknown parent are kept."""
    return lookup_join(
        children_df,
        _select_id_as(deleted_df, foreign_key),
        foreign_key,
        "left_anti",
        **join_options
    )


def find_dangling_references(
    children_df: DataFrame, foreign_key: str, parents_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` is non-null and matches no parent ``id``."""
    return lookup_join(
        children_df.dropna(subset=foreign_key),
        _select_id_as(parents_df, foreign_key),
        foreign_key,
        "left_anti",
    )


def filter_valid_references(
    df: DataFrame, foreign_key: str, parents_df: DataFrame
) -> DataFrame:
    """Return rows that reference an existing parent, including soft-deleted parents but not the ``NO_ID`` sentinel."""
    return filter_by_parent_ids(
        df.filter(F.col(foreign_key) != NO_ID), foreign_key, parents_df
    )


def reject_childless_parents(
    parents_df: DataFrame, children_df: DataFrame, foreign_key: str, count_column: str
) -> DataFrame:
    """Add each parent's child count as ``count_column``, and reject parents with no children."""
    counts_df = count_by_key(children_df, foreign_key).toDF("id", count_column)
    return reject(
        parents_df.join(counts_df, "id", "left").fillna({count_column: 0}),
        F.col(count_column) == 0,
        "unused",
    )


def deduplicate_merge_map(merges_df: DataFrame) -> DataFrame:
    """Deduplicate a merge map, keeping the lowest ``lead_id`` for each ``sub_id``."""
    return (
        merges_df.dropna(subset=["lead_id", "sub_id"])
        .groupBy("sub_id")
        .agg(F.min("lead_id").alias("lead_id"))
    )


def resolve_merge_chains(merges_df: DataFrame) -> DataFrame:
    """Resolve each ``sub_id`` to its final ``lead_id`` and the ``hops`` to it; both are null for cyclic chains."""
    pointers_df = deduplicate_merge_map(
        merges_df.filter(F.col("lead_id") != F.col("sub_id"))
    ).toDF("node", "target")
    resolved_df = resolve_pointers(pointers_df).select(
        "node", "target", F.col("hops").cast("int")
    )
    return resolved_df.toDF("sub_id", "lead_id", "hops")


def remap_merged_ids(
    df: DataFrame, column: str, merges_df: DataFrame, output_column: str, **join_options
) -> DataFrame:
    """Set ``output_column`` to the id that ``column`` was merged into, or the original id. Follows only one hop."""
    leads_df = deduplicate_merge_map(merges_df).toDF(column, "_lead")
    joined_df = lookup_join(df, leads_df, column, **join_options)
    return joined_df.withColumn(output_column, F.coalesce("_lead", column)).drop(
        "_lead"
    )


def link_call_numbers(
    items_df: DataFrame, call_numbers_df: DataFrame, **join_options
) -> DataFrame:
    """Look up each item's ``call_number`` by ``label`` and ``record`` among one library's call numbers.

    Unmatched items get the ``NO_ID`` sentinel and ambiguous matches get null. ``n_matches`` distinguishes the cases.
    """
    keys = ["label", "record"]
    matches_df = call_numbers_df.groupBy(*keys).agg(
        F.count("*").alias("n_matches"), F.min("id").alias("call_number")
    )
    linked_df = lookup_join(items_df, matches_df, keys, **join_options).fillna(
        {"n_matches": 0, "call_number": NO_ID}
    )
    return linked_df.withColumn(
        "call_number", F.when(F.col("n_matches") <= 1, F.col("call_number"))
    )


def backfill_child_references(
    parents_df: DataFrame, children_column: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Set ``foreign_keys`` to the highest id in the ``children_column`` array. Childless parents are unchanged."""
    latest_child_id = F.array_max(F.col(children_column)["id"])
    return parents_df.withColumns(
        {key: F.coalesce(latest_child_id, key) for key in foreign_keys}
    )


def explode_children(
    parents_df: DataFrame, children_column: str, parent_column: str
) -> DataFrame:
    """Explode the ``children_column`` array into one row per child, with the parent id in ``parent_column``."""
    return parents_df.select(
        F.col("id").alias(parent_column), F.inline(F.array_compact(children_column))
    )
