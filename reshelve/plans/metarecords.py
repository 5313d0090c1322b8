"""Maintain the target's record groups (metarecords)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.operators.grouping import (
    best_record,
    create_master_groups,
    map_to_groups,
    unmapped_records,
)
from reshelve.operators.joins import lookup_join
from reshelve.operators.numbering import next_id
from reshelve.operators.screening import count_by_key, filter_active
from reshelve.operators.shaping import append_aligned, soft_delete, union_all
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace


def group_records(out: Draft, data: Delivery, site: Site = SITE) -> None:
    """Stage: write the updated groups and memberships, and the newly ``added`` memberships."""
    groups = data.groups()
    members = data.memberships()
    first_id = out.start(lambda: next_id(groups))
    ungrouped = materialize(unmapped_records(data.table("record_entries"), members))
    new_groups = create_master_groups(ungrouped, groups, first_id.result())
    out.notes["first_new_id"] = first_id.result()
    out.write("metarecords", append_aligned(groups, new_groups))
    all_groups = union_all(
        [
            groups.withColumn("is_new", F.lit(False)),
            new_groups.withColumn("is_new", F.lit(True)),
        ]
    )
    out.write("added", map_to_groups(ungrouped, all_groups, stored=True))
    out.write("metarecord_members", append_aligned(members, out.read("added")))


def metarecord_grouping(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Group unassigned records by stored fingerprint, creating missing groups with their best record as master.

    Returns the added memberships. Existing groups keep their masters, and rerunning on the output is a no-op.
    """
    with Workspace(spark, out_dir).publish("metarecord_grouping") as out:
        group_records(out, Delivery(spark, data_dir))
    return out.read("added").select(
        "metarecord", "source", "fingerprint", "master_record", "is_new"
    )


def repair_masters(out: Draft, data: Delivery, site: Site = SITE) -> None:
    """Stage: write the updated groups and memberships, limited to active records, and the ``repairs`` applied."""
    groups = data.groups()
    records = data.table("record_entries").select("id", "deleted", "quality")
    active_records = filter_active(
        soft_delete(records, data.table("record_merges").select("sub_id"))
    )
    quality_scores = active_records.select(F.col("id").alias("source"), "quality")
    out.write(
        "metarecord_members",
        lookup_join(data.memberships(), quality_scores, "source", "inner"),
    )

    members = out.read("metarecord_members").withColumnRenamed("metarecord", "id")
    masters = groups.select("id", "master_record")
    with_masters = lookup_join(
        members, masters, "id", "inner", spread_by="source", stored=True
    )
    group_stats = with_masters.groupBy("id").agg(
        F.count("*").alias("n_members"),
        F.bool_or(F.col("source") == F.col("master_record")).alias("has_master"),
        best_record("source").alias("best"),
    )
    action = (
        F.when(F.col("n_members").isNull(), "drop")
        .when(F.col("has_master"), "keep")
        .otherwise("reelect")
    )
    master = F.when(F.col("has_master"), F.col("master_record")).otherwise(
        F.col("best")
    )
    with_stats = groups.join(group_stats, "id", "left")
    out.write(
        "repairs", with_stats.withColumns({"action": action, "master_record": master})
    )
    out.write(
        "metarecords",
        out.read("repairs").filter(F.col("action") != "drop").select(*groups.columns),
    )


def metarecord_master_repair(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """After merges soft-delete records, select a new master for groups that lost theirs and drop empty groups."""
    with Workspace(spark, out_dir).publish("metarecord_master_repair") as out:
        repair_masters(out, Delivery(spark, data_dir))
    return (
        out.read("repairs")
        .fillna({"n_members": 0})
        .select("id", "action", "master_record", "n_members")
    )


def metarecord_holdings_rollup(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """For each record group, count other libraries' copies and this library's incoming holdings.

    Copies and holdings are pre-aggregated per record and library before joining, to avoid skew from catch-all records.
    """
    data = Delivery(spark, data_dir)
    other_library_copies = filter_active(data.table("copies")).filter(
        F.col("circ_lib") != site.library
    )
    copy_counts = other_library_copies.groupBy("call_number", "circ_lib").agg(
        F.count("*").alias("n_copies")
    )
    record_lookup = (
        data.table("call_numbers").select("id", "record").toDF("call_number", "source")
    )
    active_records = filter_active(data.table("record_entries")).select(
        F.col("id").alias("source")
    )
    counts = union_all(
        [
            active_records.withColumn("n_records", F.lit(1)),
            copy_counts.join(record_lookup, "call_number"),
            count_by_key(data.table("holdings"), "egid").toDF("source", "n_incoming"),
        ]
    )
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_records", "n_copies", "n_incoming")
    ]
    record_totals = counts.groupBy("source", "circ_lib").agg(*agg_exprs)
    members = lookup_join(
        data.memberships().toDF("id", "source"), active_records, "source", "left_semi"
    )
    group_rows = union_all(
        [
            data.groups().select("id"),
            lookup_join(members, record_totals, "source", "inner"),
        ]
    )
    group_totals = group_rows.groupBy("id").agg(
        *agg_exprs, F.count_distinct("circ_lib").alias("n_libraries")
    )
    return group_totals.select(
        "id", "n_records", "n_copies", "n_libraries", "n_incoming"
    )
