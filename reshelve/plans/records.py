"""Standalone jobs for individual catalogue conversion steps, run on the incoming records or the target catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions import marc
from reshelve.functions.barcodes import normalize_holding_barcode
from reshelve.operators.matching import (
    assign_control_numbers,
    match_fingerprints,
    union_fingerprints,
    reject_merged_records,
)
from reshelve.operators.numbering import assign_ids, next_id, sort_rows
from reshelve.operators.records import (
    clean_records,
    drop_fields,
    fingerprint_records,
    rewrite_subfield,
    set_id_field,
)
from reshelve.operators.screening import (
    REASON,
    filter_accepted,
    is_accepted,
    filter_active,
    get_active_keys,
    status,
)
from reshelve.operators.tuning import repartition_small_input
from reshelve.schemas import RECORD_COLUMNS, RECORD_MERGES
from reshelve.sources.copy_text import write_copy_text
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.marcxml import snapshot_catalog, write_marcxml
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Workspace


def clean_incoming(data: Delivery) -> DataFrame:
    """Clean the incoming records and return each with its validation result."""
    return clean_records(repartition_small_input(data.table("incoming_records")))


def renumber(
    records: DataFrame, order_by: list[str], record_entries: DataFrame, site: Site
) -> DataFrame:
    """Assign consecutive ids from the site's first record id or the target's next id, whichever is greater."""
    return assign_ids(
        records, order_by, max(site.first_record_id, next_id(record_entries))
    )


def parse_active_catalog(record_entries: DataFrame) -> DataFrame:
    """Return the ``id`` and nested record of each active target entry with parseable XML."""
    return filter_accepted(
        snapshot_catalog(filter_active(record_entries).select("id", "marc"))
    )


def catalog_fingerprints(record_entries: DataFrame) -> DataFrame:
    """Return the ``id``, match ``fingerprint`` and ``quality`` of each entry with parseable XML and a title."""
    fingerprinted = fingerprint_records(
        snapshot_catalog(record_entries.select("id", "marc"))
    )
    return filter_accepted(fingerprinted).select("id", "fingerprint", "quality")


def expand_barcodes(records: DataFrame, site: Site) -> DataFrame:
    """Rewrite the barcodes of embedded holdings to their long form."""
    code = dict(site.holding_subfields)["l_barcode"]
    return rewrite_subfield(
        records,
        site.holding_tag,
        code,
        lambda value: normalize_holding_barcode(value, site),
    )


def records_clean(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Clean the incoming records automatically: drop empty content and quarantine records that cannot be loaded."""
    with Workspace(spark, out_dir).publish("records_clean") as out:
        out.split(
            "incoming_records",
            clean_incoming(Delivery(spark, data_dir)),
            clean=is_accepted(),
        )
    body = F.when(is_accepted(), marc.record_body())
    return out.read("incoming_records").select("rec_no", status(), body.alias("body"))


def records_renumber(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Assign and embed consecutive target ids for clean records in input order, and write the old-to-new id map."""
    data = Delivery(spark, data_dir)
    cleaned = filter_accepted(clean_incoming(data)).withColumn(
        "old_id", marc.control_number()
    )
    with_id_field = set_id_field(
        renumber(cleaned, ["rec_no"], data.table("record_entries"), site),
        *marc.NEW_ID_FIELD
    )
    with Workspace(spark, out_dir).publish("records_renumber") as out:
        out.write("records", with_id_field)
        out.write("id_map", with_id_field.select("rec_no", "old_id", "id"))
    return out.read("records").select(
        "rec_no", "id", "old_id", F.array_join("datafields.tag", ",").alias("tags")
    )


def records_fingerprint(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Compute the match fingerprint and quality of each clean record; route untitled records to ``exceptions``."""
    fingerprinted = fingerprint_records(
        filter_accepted(clean_incoming(Delivery(spark, data_dir)))
    )
    with Workspace(spark, out_dir).publish("records_fingerprint") as out:
        fingerprints = fingerprinted.select("rec_no", REASON, "fingerprint", "quality")
        out.split(
            "fingerprints", fingerprints, usable=is_accepted(), otherwise="exceptions"
        )
    return out.read("fingerprints").select("rec_no", status(), "fingerprint", "quality")


def local_fields_strip(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Remove holdings and local notes from the incoming records before loading them into the shared catalogue."""
    n_fields = F.size(marc.entries("datafields"))
    records = repartition_small_input(
        Delivery(spark, data_dir).table("incoming_records")
    ).withColumn("n_before", n_fields)
    stripped = drop_fields(records, site.local_tags)
    with Workspace(spark, out_dir).publish("local_fields_strip") as out:
        n_removed = (F.col("n_before") - n_fields).alias("n_removed")
        out.write(
            "incoming_records", stripped.select("rec_no", *RECORD_COLUMNS, n_removed)
        )
    body = F.array_join(marc.data_field_lines(), "\n")
    return out.read("incoming_records").select(
        "rec_no", "n_removed", body.alias("body")
    )


def holding_barcodes_rewrite(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Expand the item barcodes in the incoming records and log the old and new value at each position."""
    records = repartition_small_input(
        Delivery(spark, data_dir).table("incoming_records")
    )
    rewritten = expand_barcodes(records.withColumn("before", F.col("datafields")), site)

    fields = rewritten.select(
        "rec_no",
        F.posexplode(F.arrays_zip("before", "datafields")).alias("field_at", "field"),
    )
    holdings = fields.filter(F.col("field.before.tag") == site.holding_tag).select(
        "rec_no",
        "field_at",
        F.col("field.before.subfields").alias("old"),
        F.col("field.datafields.subfields").alias("new"),
    )
    subfields = holdings.select(
        "rec_no",
        "field_at",
        F.posexplode(F.arrays_zip("old", "new")).alias("at", "subfield"),
    )
    changes = subfields.filter(
        F.col("subfield.old.code") == dict(site.holding_subfields)["l_barcode"]
    ).select(
        "rec_no",
        (F.col("field_at") + 1).alias("field_no"),
        (F.col("at") + 1).alias("subfield_no"),
        F.col("subfield.old.value").alias("old_value"),
        F.col("subfield.new.value").alias("new_value"),
    )
    with Workspace(spark, out_dir).publish("holding_barcodes_rewrite") as out:
        out.write("incoming_records", rewritten.drop("before"))
        out.write("change_log", changes)
    return out.read("change_log")


def tcn_assign(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Assign each clean record a title control number unused by any active record, keeping its old one if possible."""
    data = Delivery(spark, data_dir)
    record_entries = data.table("record_entries")
    with Workspace(spark, out_dir).publish("tcn_assign") as out:
        out.write("used_control_numbers", get_active_keys(record_entries, "tcn_value"))
        out.write(
            "candidates",
            filter_accepted(clean_incoming(data)).select(
                "rec_no", marc.control_number().alias("old_id")
            ),
        )
    numbered = renumber(out.read("candidates"), ["rec_no"], record_entries, site)
    assigned = assign_control_numbers(numbered, out.read("used_control_numbers"))
    return assigned.select("rec_no", "id", "outcome", "kept_tcn", "tcn_value")


def catalog_snapshot(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Parse the target's stored XML into nested records with embedded ids, for offline processing."""
    entry_columns = ["id", "deleted", "tcn_source", "tcn_value"]
    parsed = snapshot_catalog(
        Delivery(spark, data_dir).table("record_entries").select(*entry_columns, "marc")
    )
    with Workspace(spark, out_dir).publish("catalog_snapshot") as out:
        out.split(
            "records",
            set_id_field(parsed, *marc.TARGET_ID_FIELD),
            stamped=is_accepted(),
            otherwise="unparsed",
        )
    body = F.when(is_accepted(), marc.record_body())
    return out.read("records").select(
        *entry_columns, is_accepted().alias("parsed"), body.alias("body")
    )


def catalog_fingerprint_export(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Export the target catalogue as XML with embedded ids, along with its match fingerprints and exception records."""
    record_entries = Delivery(spark, data_dir).table("record_entries")
    with Workspace(spark, out_dir).publish("catalog_fingerprint_export") as out:
        parsed = materialize(
            snapshot_catalog(record_entries.select("id", "deleted", "marc"))
        )
        out.export(
            "records_xml",
            partial(
                write_marcxml,
                set_id_field(filter_accepted(parsed), *marc.TARGET_ID_FIELD),
            ),
        )
        fingerprints = fingerprint_records(parsed).select(
            "id", "deleted", REASON, "fingerprint", "quality"
        )
        out.split(
            "fingerprints", fingerprints, usable=is_accepted(), otherwise="exceptions"
        )
    return out.read("fingerprints").select(
        "id", "deleted", status(), "fingerprint", "quality"
    )


def fingerprint_pool_sort(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Union the target and incoming fingerprints and sort them in descending order, so duplicates are adjacent."""
    data = Delivery(spark, data_dir)
    record_entries = data.table("record_entries")
    fingerprints = fingerprint_records(filter_accepted(clean_incoming(data))).select(
        "rec_no", REASON, "fingerprint", "quality"
    )
    with Workspace(spark, out_dir).publish("fingerprint_pool_sort") as out:
        target_future = out.start(
            lambda: materialize(catalog_fingerprints(record_entries))
        )
        incoming = filter_accepted(
            renumber(materialize(fingerprints), ["rec_no"], record_entries, site)
        )
        order_by = [F.desc("fingerprint"), F.desc("id")]
        combined = assign_ids(
            union_fingerprints(target_future.result(), incoming),
            order_by,
            name="position",
        )
        out.write(
            "pool",
            combined.select("position", "origin", "id", "fingerprint", "quality"),
        )
        columns = ["fingerprint", "id", "quality", "origin"]
        out.export(
            "pool_text",
            partial(
                write_copy_text, sort_rows(combined, ["position"]), columns=columns
            ),
        )
    return out.read("pool")


def fingerprint_match(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Deduplicate incoming records against active target records and each other, mapping duplicates to lead records.

    Writes the merge map and the load set (the clean records left after deduplication).
    """
    data = Delivery(spark, data_dir)
    record_entries = data.table("record_entries")
    with Workspace(spark, out_dir).publish("fingerprint_match") as out:
        target_future = out.start(
            lambda: materialize(catalog_fingerprints(filter_active(record_entries)))
        )
        records = renumber(
            fingerprint_records(filter_accepted(clean_incoming(data))),
            ["rec_no"],
            record_entries,
            site,
        )
        incoming = filter_accepted(records).select(
            "id", "rec_no", "fingerprint", "quality"
        )
        out.write("record_merges", match_fingerprints(target_future.result(), incoming))
        merges = out.read("record_merges")
        out.export(
            "merge_map_text",
            partial(write_copy_text, merges, columns=RECORD_MERGES.names),
        )
        with_id_field = set_id_field(records, *marc.NEW_ID_FIELD).select(
            "id", "rec_no", *RECORD_COLUMNS
        )
        out.write(
            "load_set", filter_accepted(reject_merged_records(with_id_field, merges))
        )
    return merges
