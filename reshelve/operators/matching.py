"""Deduplicate catalogue records by fingerprint and assign control numbers to new records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import flag_matches, lookup_join
from reshelve.operators.screening import reject
from reshelve.operators.shaping import union_all

GENERATED_TCN_PREFIX = "AUTO-"


def union_fingerprints(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the ``id``, ``fingerprint`` and ``quality`` of both inputs, tagging each row with its ``origin``."""
    return union_all(
        df.select(F.lit(origin).alias("origin"), "id", "fingerprint", "quality")
        for origin, df in (("target", target), ("incoming", incoming))
    )


def select_lead_records(fingerprints: DataFrame) -> DataFrame:
    """Select the lead record per fingerprint, preferring target records, then highest quality, then lowest id."""
    rank = F.struct(
        (F.col("origin") == "incoming").alias("is_new"),
        (-F.col("quality")).alias("sparseness"),
        "id",
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(rank).alias("lead"), F.max(rank).alias("last")
    )
    return groups.select(
        "fingerprint",
        F.col("lead.id").alias("lead_id"),
        F.col("lead.is_new").alias("lead_is_new"),
        (F.col("last.is_new") & (F.col("last") != F.col("lead"))).alias("has_subs"),
    )


def match_fingerprints(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build the merge map from each incoming duplicate (``sub_id``) to its lead record (``lead_id``).

    Target records are never merged into another record, so the map contains no chains.
    """
    leads = (
        select_lead_records(union_fingerprints(target, incoming))
        .filter("has_subs")
        .drop("has_subs")
    )
    matched = lookup_join(incoming, leads, "fingerprint", "inner", spread_by="id")
    duplicates = matched.filter(F.col("id") != F.col("lead_id"))
    return duplicates.withColumnRenamed("id", "sub_id").drop("fingerprint", "quality")


def reject_merged_records(records: DataFrame, merges: DataFrame) -> DataFrame:
    """Reject records that were merged into another record. The accepted records are the ones to load."""
    flagged = flag_matches(
        records, "id", merges.select("sub_id").distinct(), "_merged", spread_by="id"
    )
    return reject(flagged, F.col("_merged"), "merged").drop("_merged")


def assign_control_numbers(records: DataFrame, existing_tcns: DataFrame) -> DataFrame:
    """Assign each record (with ``id`` and ``old_id``) a unique ``tcn_value`` that is not in ``existing_tcns``.

    ``outcome`` reports whether the old id was ``kept``, ``missing``, ``in_use`` or ``claimed`` by a lower id. A record
    that cannot keep its old id gets ``AUTO-<id>``, suffixed with more plus signs than any existing number of that form.
    """
    all_tcns = union_all(
        [records.select("old_id", "id"), existing_tcns.toDF("old_id")]
    ).dropna(subset="old_id")
    conflicts = (
        all_tcns.groupBy("old_id")
        .agg(
            F.min("id").alias("_first_id"),
            F.max(F.col("id").isNull()).alias("_in_use"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    base_tcn = F.rtrim("old_id", F.lit("+"))
    suffix_lengths = (
        all_tcns.filter(F.col("old_id").startswith(GENERATED_TCN_PREFIX))
        .groupBy(base_tcn.alias("_generated"))
        .agg(F.max(F.length("old_id") - F.length(base_tcn) + 1).alias("_marks"))
    )

    candidates = records.withColumn(
        "_generated", F.concat(F.lit(GENERATED_TCN_PREFIX), F.col("id").cast("string"))
    )
    candidates = lookup_join(candidates, conflicts, "old_id", spread_by="id")
    candidates = lookup_join(candidates, suffix_lengths, "_generated", spread_by="id")
    outcome = (
        F.when(F.col("old_id").isNull(), "missing")
        .when(F.col("_in_use"), "in_use")
        .when(F.col("_first_id") < F.col("id"), "claimed")
        .otherwise("kept")
    )
    kept_tcn = F.when(outcome == "kept", F.col("old_id"))
    generated_tcn = F.concat_ws("", "_generated", F.repeat(F.lit("+"), F.col("_marks")))
    return candidates.select(
        *records.columns,
        outcome.alias("outcome"),
        kept_tcn.alias("kept_tcn"),
        F.coalesce(kept_tcn, generated_tcn).alias("tcn_value"),
    )
