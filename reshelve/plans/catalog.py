"""End-to-end catalog migration: convert an export, load it into the target, and extract its holdings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions import marc
from reshelve.functions.xml_parser import count_marcxml_fields
from reshelve.operators.matching import (
    assign_control_numbers,
    match_fingerprints,
    reject_merged_records,
)
from reshelve.operators.records import (
    clean_records,
    drop_fields,
    explode_holdings,
    fingerprint_records,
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
from reshelve.operators.shaping import (
    append_aligned,
    assign_columns,
    conform_schema,
    count_rows,
    union_all,
)
from reshelve.operators.tuning import repartition_small_input
from reshelve.plans.exports import keep_refused_payload
from reshelve.plans.records import (
    catalog_fingerprints,
    clean_incoming,
    expand_barcodes,
    renumber,
)
from reshelve.plans.stages import run_stages
from reshelve.schemas import HOLDINGS, RECORD_COLUMNS, RECORD_MERGES
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.copy_text import write_copy_text
from reshelve.sources.delivery import ADDED, Delivery, Folders
from reshelve.sources.marc_binary import read_marc_binary
from reshelve.sources.marcxml import record_xml, write_marcxml
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace


def _with_match_columns(records: DataFrame) -> DataFrame:
    """Add ``old_id``, the match fingerprint and the quality score to cleaned records."""
    return fingerprint_records(records).withColumn("old_id", marc.control_number())


def _assign_record_ids(
    records: DataFrame, order_by: list[str], record_entries: DataFrame, site: Site
) -> DataFrame:
    """Assign each record a new ``id`` and write it to the MARC id field."""
    return set_id_field(
        renumber(records, order_by, record_entries, site), *marc.NEW_ID_FIELD
    )


def build_record_entries(
    records: DataFrame, record_entries: DataFrame, site: Site, keep: list[str]
) -> DataFrame:
    """Convert records with ids to target record table rows, plus ``kept_tcn``, ``n_fields`` and the ``keep`` columns.

    The stored fingerprint, which the target uses to group editions, is the match fingerprint without the ISBN.
    """
    with_control_numbers = assign_control_numbers(
        records, get_active_keys(record_entries, "tcn_value")
    )
    return drop_fields(with_control_numbers, site.local_tags).select(
        "id",
        F.lit(False).alias("deleted"),
        F.when(F.col("kept_tcn").isNull(), "Generated")
        .otherwise("Legacy")
        .alias("tcn_source"),
        "tcn_value",
        record_xml().alias("marc"),
        F.replace(F.substring_index("fingerprint", "|", 2), F.lit("|")).alias(
            "fingerprint"
        ),
        "quality",
        "kept_tcn",
        F.size("datafields").alias("n_fields"),
        *keep,
    )


def dedupe_catalog(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: decode and clean a binary export, match it against the target, and prepare ``new_entries`` to load.

    Merged records are included. They are loaded and then soft-deleted, so that their ids still resolve.
    """
    record_entries = data.table("record_entries")
    target_future = out.start(
        lambda: materialize(catalog_fingerprints(filter_active(record_entries)))
    )
    validated = clean_records(
        read_marc_binary(data.exports("marc"), site.marc_encoding)
    )
    out.split(
        "decoded", keep_refused_payload(validated, *RECORD_COLUMNS), clean=is_accepted()
    )

    cleaned = out.read("decoded", "clean").select(*RECORD_KEY, *RECORD_COLUMNS)
    records = _assign_record_ids(
        _with_match_columns(cleaned), RECORD_KEY, record_entries, site
    )
    fingerprints = records.select("id", REASON, "fingerprint", "quality")
    out.write(
        "record_merges",
        match_fingerprints(target_future.result(), filter_accepted(fingerprints)),
    )
    out.write(
        "new_entries",
        build_record_entries(records, record_entries, site, keep=RECORD_KEY),
    )
    out.export("records_xml", partial(write_marcxml, records))
    out.write("id_map", records.select(*RECORD_KEY, "old_id", "id"))
    out.split(
        "fingerprints", fingerprints, usable=is_accepted(), otherwise="exceptions"
    )

    merges = out.read("record_merges")
    out.export(
        "merge_map_text", partial(write_copy_text, merges, columns=RECORD_MERGES.names)
    )
    renumbered = reject_merged_records(
        records.select("id", *RECORD_COLUMNS), merges
    ).withColumnRenamed("id", "rec_no")
    out.split(
        "incoming_records", renumbered, load_set=is_accepted(), otherwise="merged_away"
    )


def prepare_entries(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: convert the cleaned incoming records to ``new_entries``, without matching them."""
    record_entries = data.table("record_entries")
    # Materialize the cleaned records first, because a range sort reads its input twice.
    fingerprinted = materialize(
        _with_match_columns(filter_accepted(clean_incoming(data)))
    )
    records = _assign_record_ids(fingerprinted, ["rec_no"], record_entries, site)
    out.write(
        "new_entries",
        build_record_entries(records, record_entries, site, keep=["rec_no"]),
    )


def _write_load_log(out: Draft, site: Site, **tables: DataFrame) -> None:
    out.write(
        "load_log",
        assign_columns(
            count_rows(**tables), {"library": site.library, "run_date": site.run_date}
        ),
    )


def load_entries(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: export ``new_entries`` as bulk-load text, write the updated record table, and log the row counts."""
    record_entries = data.table("record_entries")
    new_entries = data.table("new_entries")
    out.export("new_entries_text", partial(write_copy_text, new_entries))
    out.write("record_entries", append_aligned(record_entries, new_entries))
    _write_load_log(
        out,
        site,
        n_before=record_entries,
        n_loaded=new_entries,
        n_after=out.read("record_entries"),
    )


def add_entries(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: like ``load_entries``, but write only the new records, for chains that write the full table later."""
    record_entries = data.table("record_entries")
    new_entries = data.table("new_entries")
    out.export("new_entries_text", partial(write_copy_text, new_entries))
    out.write(
        f"record_entries{ADDED}", conform_schema(new_entries, record_entries.schema)
    )
    all_entries = record_entries.unionByName(out.read(f"record_entries{ADDED}"))
    _write_load_log(
        out, site, n_before=record_entries, n_loaded=new_entries, n_after=all_entries
    )


def extract_items(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: expand the barcodes in the incoming records and flatten their embedded holdings into rows."""
    rewritten = expand_barcodes(
        repartition_small_input(data.table("incoming_records")), site
    )
    out.write("rewritten_records", rewritten)
    holdings = explode_holdings(
        rewritten, "rec_no", site.holding_tag, site.holding_subfields
    ).select(*HOLDINGS.names)
    out.write("holdings", holdings)
    out.export("holdings_text", partial(write_copy_text, holdings))


def catalog_convert(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Convert a binary catalog export to loadable records and return the outcome for each exported record.

    Quarantined records report their rejection reason. All others report their new id, the lead record they merge
    into, their retained control number and the number of fields to be loaded.
    """
    with Workspace(spark, out_dir).publish("catalog_convert") as out:
        dedupe_catalog(out, Delivery(spark, data_dir), site)
    lead_ids = out.read("record_merges").select(F.col("sub_id").alias("id"), "lead_id")
    converted = out.read("new_entries").join(lead_ids, "id", "left")
    rejected = out.read("decoded", "quarantine").select(*RECORD_KEY, REASON)
    return union_all([converted, rejected]).select(
        *RECORD_KEY, status(), "id", "lead_id", "kept_tcn", "n_fields"
    )


def catalog_load(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Append the cleaned incoming records to the target's record table, exactly once even across restarts.

    Returns the written table. Field counts come from re-parsing its XML, which verifies that the output is readable.
    """
    stages = {"catalog_prepare": prepare_entries, "catalog_load": load_entries}
    prepared, loaded = run_stages(
        stages, Delivery(spark, data_dir), Workspace(spark, out_dir), site
    ).values()
    n_fields = count_marcxml_fields(F.col("marc").cast("binary"))["n_fields"].alias(
        "n_fields"
    )
    written = repartition_small_input(loaded.read("record_entries")).select(
        "id", "deleted", "tcn_value", n_fields
    )
    new_entries = prepared.read("new_entries").select("id", "kept_tcn", "rec_no")
    is_new = F.col("rec_no").isNotNull()
    kept_tcn = F.when(is_new, F.col("kept_tcn")).otherwise(F.col("tcn_value"))
    return written.join(new_entries, "id", "left").select(
        "id", is_new.alias("is_new"), "deleted", kept_tcn.alias("kept_tcn"), "n_fields"
    )


def holdings_extract(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Extract the incoming records' embedded holdings to a flat, numbered bulk-load file with expanded barcodes."""
    with Workspace(spark, out_dir).publish("holdings_extract") as out:
        extract_items(out, Delivery(spark, data_dir), site)
    return out.read("holdings").select("hseq", "egid", *dict(site.holding_subfields))
