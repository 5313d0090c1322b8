"""Metarecords: groups of records that share the target system's stored fingerprint, such as the editions of one work.

Groups (``id``, ``fingerprint``, ``master_record``) and memberships (``metarecord``, ``source``) are two flat tables,
so a large group never has to fit into a single row or task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join
from reshelve.operators.numbering import assign_ids
from reshelve.operators.screening import filter_active


def best_record(id_column: str) -> Column:
    """Aggregate to the id with the highest ``quality``, then lowest id. Null ranks highest, as in the target system."""
    sort_key = F.struct(
        F.col("quality").isNotNull(), -F.col("quality").cast("long"), id_column
    )
    return F.min_by(id_column, sort_key)


def unmapped_records(records_df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Return the ``source`` id, ``fingerprint`` and ``quality`` of active records with a fingerprint but no group."""
    candidates_df = filter_active(records_df).select(
        F.col("id").alias("source"), "fingerprint", "quality"
    )
    return candidates_df.dropna(subset="fingerprint").join(
        memberships_df.select("source").distinct(), "source", "left_anti"
    )


def create_master_groups(
    pending_df: DataFrame, groups_df: DataFrame, first_id: int
) -> DataFrame:
    """Create a group for each pending fingerprint that has none, with ids from ``first_id`` in fingerprint order."""
    masters_df = pending_df.groupBy("fingerprint").agg(
        best_record("source").alias("master_record")
    )
    new_groups_df = masters_df.join(
        groups_df.select("fingerprint").distinct(), "fingerprint", "left_anti"
    )
    return assign_ids(new_groups_df, ["fingerprint"], first_id).select(
        "id", "fingerprint", "master_record"
    )


def map_to_groups(
    pending_df: DataFrame, groups_df: DataFrame, **join_options
) -> DataFrame:
    """Join each pending record to every group with its fingerprint, renaming the group id to ``metarecord``."""
    metarecords_df = groups_df.withColumnRenamed("id", "metarecord")
    records_df = pending_df.select("source", "fingerprint")
    return lookup_join(
        records_df,
        metarecords_df,
        "fingerprint",
        "inner",
        spread_by="source",
        **join_options
    )
