"""Stages that run after the item and patron loads: record grouping, call number consolidation and loan replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import NO_ID, SITE, Site
from reshelve.functions.values import utc_day
from reshelve.operators.joins import lookup_join
from reshelve.plans.call_numbers import consolidate_call_numbers
from reshelve.plans.items import ITEM_STAGES
from reshelve.plans.loans import replay_loans
from reshelve.plans.metarecords import group_records, repair_masters
from reshelve.plans.patrons import migrate_patrons
from reshelve.plans.stages import (
    require_finished_stages,
    overlay,
    run_chains,
    run_stages,
)
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.workspace import Version, Workspace

LOAD_CHAINS = (ITEM_STAGES, {"patron_migration": migrate_patrons})
POST_LOAD_STAGES = {
    "metarecord_grouping": group_records,
    "metarecord_master_repair": repair_masters,
    "call_numbers_consolidate": consolidate_call_numbers,
    "checkout_live_outcomes": replay_loans,
}


def run_cutover(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    stage: str | None = None,
) -> dict[str, Version]:
    """Run any unfinished load and post-load stages, and return each stage's version.

    If ``stage`` is given, run only that stage, and fail unless the loads and all upstream stages have finished.
    """
    if stage is not None and stage not in POST_LOAD_STAGES:
        raise ValueError(
            f"Unknown stage {stage}; choose from {', '.join(POST_LOAD_STAGES)}"
        )
    data = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if stage:
        for chain in LOAD_CHAINS:
            require_finished_stages(chain, data, workspace, site, needed_by=stage)
    loaded = run_chains(LOAD_CHAINS, data, workspace, site)
    return loaded | run_stages(
        POST_LOAD_STAGES, overlay(data, loaded.values()), workspace, site, only=stage
    )


def _get_record_groups(data: Delivery) -> DataFrame:
    """Return the oldest group of each grouped ``record``, with that group's master record and size."""
    members = data.memberships()
    sizes = (
        members.distinct().groupBy("metarecord").agg(F.count("*").alias("n_members"))
    )
    groups = sizes.join(
        data.groups().select(F.col("id").alias("metarecord"), "master_record"),
        "metarecord",
    )
    oldest_groups = members.groupBy(F.col("source").alias("record")).agg(
        F.min("metarecord").alias("metarecord")
    )
    return lookup_join(
        oldest_groups, groups, "metarecord", spread_by="record", counted_by="n_members"
    )


def cutover_finish(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Finish a load: group records, repair masters, consolidate call numbers, and replay the open loans.

    Each stage reads the tables as updated by earlier stages, and a restart resumes after the last finished stage.
    Returns each migrated copy with its final call number, record and group, and with its borrower if it is on loan.
    """
    versions = run_cutover(spark, data_dir, out_dir, site)
    data = overlay(Delivery(spark, data_dir), versions.values())
    site_copies = (
        data.table("copies")
        .filter(F.col("circ_lib") == site.library)
        .select("id", "call_number")
    )
    borrowers = data.table("accounts").select(
        F.col("id").alias("usr"), F.col("usrname").alias("borrower")
    )
    new_circulations = versions["checkout_live_outcomes"].read("new_circulations")
    loans = new_circulations.select(
        F.col("target_copy").alias("id"), "usr", utc_day("due_date").alias("due_date")
    )
    copies = (
        versions["item_migration"]
        .read("staged_copies")
        .select("id", "hseq", "barcode")
        .join(site_copies, "id")
    )
    copies = copies.join(
        lookup_join(loans, borrowers, "usr", spread_by="id", stored=True), "id", "left"
    )

    records = (
        data.table("call_numbers")
        .filter(F.col("id") != NO_ID)
        .select(F.col("id").alias("call_number"), "record")
    )
    with_groups = lookup_join(
        records,
        _get_record_groups(data),
        "record",
        spread_by="call_number",
        stored=True,
    )
    return lookup_join(
        copies,
        with_groups,
        "call_number",
        spread_by="id",
        stored=True,
        typical_rows=site_copies,
    ).select(
        "hseq",
        "barcode",
        "call_number",
        "record",
        "metarecord",
        "master_record",
        "n_members",
        "borrower",
        "due_date",
    )
