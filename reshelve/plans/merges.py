"""Validate and apply merge maps, which pair a surviving lead record with a sub record that is merged into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.operators.joins import lookup_join
from reshelve.operators.links import resolve_merge_chains, remap_merged_ids
from reshelve.operators.screening import count_duplicate_keys, count_by_key
from reshelve.plans.items import retire_merged_records
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Workspace


def merge_map_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Validate each distinct pair in a manually edited merge map before it remaps holdings and soft-deletes records."""
    data = Delivery(spark, data_dir)
    pairs = (
        data.table("record_merges")
        .groupBy("lead_id", "sub_id")
        .agg(F.count("*").alias("n_rows"))
    )
    lead_counts = pairs.groupBy(F.col("sub_id").alias("id")).agg(
        F.count("lead_id").alias("n_leads")
    )
    # After the full join, "deleted" is null for ids with no record, and "n_leads" is null for ids that are not subs.
    known_ids = data.table("record_entries").join(lead_counts, "id", "full")
    id_lookup = materialize(
        known_ids.select("id", F.struct("deleted", "n_leads").alias("facts"))
    )
    for role, other_role in (("sub", "lead"), ("lead", "sub")):
        pairs = lookup_join(
            pairs,
            id_lookup.toDF(f"{role}_id", role),
            f"{role}_id",
            spread_by=f"{other_role}_id",
            stored=True,
        )
    status = (
        F.when(F.col("lead_id").isNull() | F.col("sub_id").isNull(), "incomplete")
        .when(F.col("lead_id") == F.col("sub_id"), "self")
        .when(F.col("lead.deleted").isNull() | F.col("sub.deleted").isNull(), "unknown")
        .when(F.col("sub.n_leads") > 1, "conflict")
        .when(F.col("lead.n_leads").isNotNull(), "chained")
        .when(F.col("lead.deleted"), "dead_lead")
        .otherwise("ok")
    )
    return pairs.select("lead_id", "sub_id", "n_rows", status.alias("status"))


def merged_ids_remap(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Remap holdings from merged records to their lead record, and report sub records that have multiple leads."""
    data = Delivery(spark, data_dir)
    merges = data.table("record_merges")
    with Workspace(spark, out_dir).publish("merged_ids_remap") as out:
        conflicts = count_duplicate_keys(
            merges.dropna().distinct(), "sub_id", F.min("lead_id").alias("chosen_lead")
        )
        out.write("conflicting_subs", conflicts.withColumnRenamed("n_rows", "n_leads"))
    remapped = remap_merged_ids(
        data.table("holdings").select("hseq", "egid"), "egid", merges, "record"
    )
    return remapped.withColumn("moved", ~F.col("record").eqNullSafe(F.col("egid")))


def merged_records_retire(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete merged sub records, and return every record with a ``changed`` flag."""
    data = Delivery(spark, data_dir)
    with Workspace(spark, out_dir).publish("merged_records_retire") as out:
        retire_merged_records(out, data)
    deleted_before = (
        data.table("record_entries")
        .filter("deleted")
        .select("id", F.lit(True).alias("before"))
    )
    changed = F.col("deleted") & F.col("before").isNull()
    written = out.read("record_entries").join(deleted_before, "id", "left")
    return written.select("id", "deleted", changed.alias("changed"))


def merge_chains_resolve(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Resolve merge chains to their final lead record, detect cycles, and count the affected holdings.

    Writes the flattened merge map, in which each sub record points directly to its final lead.
    """
    data = Delivery(spark, data_dir)
    chains = resolve_merge_chains(data.table("record_merges"))
    with Workspace(spark, out_dir).publish("merge_chains_resolve") as out:
        out.write("record_merges", chains.select("lead_id", "sub_id").dropna())
    holding_counts = count_by_key(data.table("holdings"), "egid").toDF(
        "sub_id", "n_holdings"
    )
    status = F.when(F.col("lead_id").isNull(), "cycle").otherwise("resolved")
    with_counts = chains.join(holding_counts, "sub_id", "left").fillna(
        {"n_holdings": 0}
    )
    return with_counts.select(
        "sub_id",
        status.alias("status"),
        F.col("lead_id").alias("final_id"),
        "hops",
        "n_holdings",
    )
