"""Streaming jobs that match and group catalogue records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.operators.grouping import (
    create_master_groups,
    map_to_groups,
    unmapped_records,
)
from reshelve.operators.joins import lookup_join
from reshelve.operators.matching import select_lead_records
from reshelve.operators.numbering import next_id
from reshelve.operators.records import fingerprint_records
from reshelve.operators.screening import REASON, count_by_key, filter_active
from reshelve.operators.shaping import union_all
from reshelve.plans.records import catalog_fingerprints
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace
from reshelve.streaming.index import read_by_keys, read_matching_buckets, write_indexed
from reshelve.streaming.journal import Journal


def stream_record_matching(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match streaming records against active target records, routing them to matched, new or untitled.

    The target's XML is parsed once into a table of lead records, which later runs reuse until the target changes.
    The table is bucketed by fingerprint, so each batch reads only the buckets for its own fingerprints.
    """
    delivery = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)

    def index_target(out: Draft) -> None:
        fingerprints = catalog_fingerprints(
            filter_active(delivery.table("record_entries"))
        ).withColumn("origin", F.lit("target"))
        write_indexed(
            out,
            "leads",
            materialize(
                select_lead_records(fingerprints).select("fingerprint", "lead_id")
            ),
            ["fingerprint"],
        )

    target_index = workspace.once(
        "target_leads", [delivery.stamp("record_entries")], index_target
    )

    def route_records(batch: DataFrame, out: Draft) -> None:
        leads = read_matching_buckets([target_index], "leads", batch)
        joined = lookup_join(
            batch, leads, "fingerprint", spread_by="rec_no", stored=True
        )
        status = F.coalesce(
            REASON, F.when(F.col("lead_id").isNull(), "new").otherwise("matched")
        )
        routed = joined.withColumn("status", status).drop(REASON)
        part_conditions = {part: F.col("status") == part for part in ("matched", "new")}
        out.split("records", routed, **part_conditions, otherwise="untitled")

    journal = Journal(workspace, "stream_record_matching")
    journal.follow(
        fingerprint_records(delivery.stream("incoming_records")), route_records, every
    )
    return journal.read("records").select("rec_no", "status", "lead_id")


def stream_metarecord_grouping(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assign newly loaded records to groups by stored fingerprint, creating each missing group once.

    A new group's master is its best record in the batch that created it, and never changes. The target's groups and
    memberships are indexed once, and each batch stores the next available id for the following batch. Returns each
    record grouped so far, with the number of records added under its fingerprint.
    """
    delivery = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    journal = Journal(workspace, "stream_metarecord_grouping")

    def index_groups(out: Draft) -> None:
        write_indexed(
            out, "members", delivery.memberships().select("source"), ["source"]
        )
        write_indexed(
            out,
            "groups",
            delivery.groups().withColumn("is_new", F.lit(False)),
            ["fingerprint"],
        )
        out.notes["next_id"] = next_id(delivery.groups())

    target_index = workspace.once(
        "target_groups", [delivery.stamp("metarecords")], index_groups
    )

    def assign_groups(batch: DataFrame, out: Draft) -> None:
        batch = materialize(batch)
        members = read_by_keys(
            [target_index], "members", batch.withColumnRenamed("id", "source")
        )
        unmapped = materialize(unmapped_records(batch, members))
        existing_groups = read_by_keys(
            [target_index, *journal.versions], "groups", unmapped
        )
        first_id = max(target_index.notes["next_id"], journal.note("next_id", 0))
        new_groups = create_master_groups(
            unmapped, existing_groups, first_id
        ).withColumn("is_new", F.lit(True))
        journal.append(out, "groups", new_groups, ["fingerprint"])
        out.notes["next_id"] = first_id + new_groups.count()
        oldest_group_aggs = [
            F.min_by(name, "id").alias(name)
            for name in ("id", "master_record", "is_new")
        ]
        out.write(
            "members",
            map_to_groups(
                unmapped,
                union_all([existing_groups, new_groups])
                .groupBy("fingerprint")
                .agg(*oldest_group_aggs),
            ),
        )

    journal.follow(
        delivery.stream("record_entries").select(
            "id", "deleted", "fingerprint", "quality"
        ),
        assign_groups,
        every,
    )
    members = journal.read("members")
    added_counts = count_by_key(members, "fingerprint").withColumnRenamed(
        "n_rows", "n_added"
    )
    return lookup_join(members, added_counts, "fingerprint", spread_by="source").select(
        "source", "fingerprint", "is_new", "n_added", "metarecord", "master_record"
    )
