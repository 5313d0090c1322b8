"""Jobs for call numbers, which link a library's copies to a catalogue record under one shelf label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.text import trim_spaces
from reshelve.operators.joins import lookup_join
from reshelve.operators.links import (
    filter_by_parent_ids,
    reject_childless_parents,
    resolve_merge_chains,
    filter_valid_references,
    link_call_numbers,
    remap_merged_ids,
)
from reshelve.operators.numbering import next_id, sort_rows
from reshelve.operators.screening import filter_accepted, is_accepted, filter_active
from reshelve.operators.shaping import build_dimension, conform_schema
from reshelve.plans.holdings import validate_holdings
from reshelve.schemas import CALL_NUMBERS, RECORD_MERGES
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace


def resolve_label_records(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    """Add the post-merge ``record`` id to a materialized table of distinct (``egid``, ``label``) pairs.

    There are far fewer pairs than holdings, so merges and call numbers are resolved on the pairs and joined back once.
    """
    return remap_merged_ids(pairs, "egid", merges, "record", spread_by="label")


def build_call_numbers(
    labels: DataFrame, record_entries: DataFrame, first_id: int, site: Site
) -> DataFrame:
    """Build one call number per distinct ``label`` and existing ``record``, with ids assigned in that order."""
    valid_labels = filter_valid_references(labels, "record", record_entries)
    constants = {
        "owning_lib": site.library,
        "creator": site.staff_id,
        "editor": site.staff_id,
    }
    return conform_schema(
        build_dimension(valid_labels, ["label", "record"], constants, first_id),
        CALL_NUMBERS,
    )


def call_numbers_build(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Build the library's call numbers from its accepted holdings. Merges apply first, so merged records share them."""
    data = Delivery(spark, data_dir)
    with Workspace(spark, out_dir).publish("call_numbers_build") as out:
        first_id = out.start(lambda: next_id(data.table("call_numbers")))
        accepted = filter_accepted(validate_holdings(data.table("holdings"), site))
        labels = resolve_label_records(
            materialize(accepted.select("egid", "label").distinct()),
            data.table("record_merges"),
        )
        call_numbers = build_call_numbers(
            labels, data.table("record_entries"), first_id.result(), site
        )
        out.write("staged_call_numbers", sort_rows(call_numbers, ["id"]))
    return out.read("staged_call_numbers")


def call_numbers_link(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Link each holding to the library's existing call number, and quarantine holdings with multiple matches."""
    data = Delivery(spark, data_dir)
    holdings = data.table("holdings").select(
        "hseq", F.col("egid").alias("record"), trim_spaces("l_call_num").alias("label")
    )
    library_call_numbers = data.table("call_numbers").filter(
        F.col("owning_lib") == site.library
    )
    status = (
        F.when(F.col("n_matches") == 0, "missing")
        .when(F.col("n_matches") == 1, "linked")
        .otherwise("ambiguous")
    )
    links = link_call_numbers(
        holdings, library_call_numbers, spread_by="hseq"
    ).withColumn("status", status)
    with Workspace(spark, out_dir).publish("call_numbers_link") as out:
        out.split("links", links, settled=F.col("status") != "ambiguous")
    return out.read("links").select("hseq", "n_matches", "status", "call_number")


def orphan_call_numbers_drop(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the updated call numbers, quarantining those that no copy references, and return the rest."""
    data = Delivery(spark, data_dir)
    validated = reject_childless_parents(
        data.table("call_numbers"), data.table("copies"), "call_number", "n_copies"
    )
    with Workspace(spark, out_dir).publish("orphan_call_numbers_drop") as out:
        out.split("call_numbers", validated, used=is_accepted())
    return out.read("call_numbers", "used").select(
        "id", "label", "record", "owning_lib", "n_copies"
    )


def consolidate_call_numbers(out: Draft, data: Delivery, site: Site = SITE) -> None:
    """Pipeline stage: write the updated call numbers and copies, and a log of call number ``changes``."""
    call_numbers = data.table("call_numbers")
    keys = ["label", "record", "owning_lib"]
    # Materialize the chains: they are a union of one table per pass, and Spark would join each to the records separately.
    chains = materialize(resolve_merge_chains(data.table("record_merges")))
    active_merges = filter_by_parent_ids(
        chains, "lead_id", filter_active(data.table("record_entries"))
    )
    remapped = call_numbers.withColumn("old_record", F.col("record"))
    remapped = materialize(
        remap_merged_ids(
            remapped, "old_record", active_merges, "record", spread_by="id"
        )
    )
    duplicate_groups = (
        remapped.groupBy(*keys)
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    resolved = lookup_join(
        remapped, duplicate_groups, keys, spread_by="id", counted_by="n"
    ).drop("n")
    resolved = materialize(resolved.withColumn("kept_id", F.coalesce("kept_id", "id")))
    is_duplicate = F.col("id") != F.col("kept_id")
    action = (
        F.when(is_duplicate, "folded")
        .when(F.col("record") != F.col("old_record"), "moved")
        .alias("action")
    )
    out.write(
        "changes",
        resolved.select("id", action, "old_record", "record", "kept_id").dropna(
            subset="action"
        ),
    )
    out.write(
        "call_numbers", resolved.filter(~is_duplicate).select(*CALL_NUMBERS.names)
    )

    id_map = (
        out.read("changes")
        .filter(is_duplicate)
        .select("kept_id", "id")
        .toDF(*RECORD_MERGES.names)
    )
    out.write(
        "copies",
        remap_merged_ids(
            data.table("copies"), "call_number", id_map, "call_number", spread_by="id"
        ),
    )


def call_numbers_consolidate(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Remap every library's call numbers from merged records to their leads, then deduplicate, keeping the lowest id.

    Soft-deleting a merged record would otherwise hide other libraries' copies of it, and duplicate call numbers make
    links ambiguous. Merge chains are resolved to the final lead and applied only if that record is active. Call numbers
    are duplicates if they then share a non-null label, record and library. The updated call numbers and copies are
    published together. Returns each ``moved`` or ``folded`` call number, with the id that its copies now reference.
    """
    with Workspace(spark, out_dir).publish("call_numbers_consolidate") as out:
        consolidate_call_numbers(out, Delivery(spark, data_dir))
    return out.read("changes")
