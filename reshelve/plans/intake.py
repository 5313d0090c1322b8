"""Ingest a folder of raw files into the input tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.operators.joins import lookup_join
from reshelve.operators.numbering import assign_ids, next_id
from reshelve.operators.screening import REASON, is_accepted, status
from reshelve.operators.shaping import union_all
from reshelve.plans.exports import HOLDINGS_PREAMBLE_LINES, keep_refused_payload
from reshelve.schemas import (
    HOLDINGS,
    PATRON_FILE,
    RECORD_COLUMNS,
    RECORD_MERGES,
    TEXT,
    columns,
)
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.copy_text import read_copy_text
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.header_csv import read_header_csv
from reshelve.sources.marc_binary import read_marc_binary
from reshelve.sources.marcxml import validate_records
from reshelve.storage.workspace import Workspace

# Schemas of the tab-separated worksheets that staff fill in.
LOOKUP_SCHEMAS = {
    "location_map": columns(name=TEXT, mapped_to=TEXT, shelf=TEXT),
    "profile_map": columns(name=TEXT, mapped_to=TEXT),
}
# The export kinds that each table is read from.
SOURCES = {
    "holdings": ["holdings"],
    "patrons": ["patrons"],
    "incoming_records": ["marc", "marcxml"],
    "record_merges": ["merges"],
    "lookups": list(LOOKUP_SCHEMAS),
}


def _with_sequence_number(
    df: DataFrame, raw_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a unique number that increases by file and then by record. Gaps are allowed, to avoid sorting the rows."""
    stride = next_id(raw_df, "rec_no")
    file_numbers = assign_ids(
        raw_df.select("file_name").distinct(), ["file_name"], start=0, name="file_no"
    )
    numbered = lookup_join(
        df,
        file_numbers,
        "file_name",
        spread_by="rec_no",
        stored=True,
        typical_rows=raw_df,
    )
    pos = F.col("rec_no")
    return numbered.withColumns(
        {"place_in_file": pos, output_col: F.col("file_no") * stride + pos}
    ).drop("file_no")


def _build_holdings(raw_df: DataFrame) -> DataFrame:
    """Parse holdings with a new ``hseq``. The original, kept as ``file_hseq``, may restart per file or be missing."""
    holdings = read_copy_text(raw_df, HOLDINGS, HOLDINGS_PREAMBLE_LINES).withColumn(
        "file_hseq", F.col("hseq")
    )
    return _with_sequence_number(holdings, raw_df, "hseq")


def _build_incoming_records(raw_df: DataFrame, site: Site) -> DataFrame:
    binary_records = read_marc_binary(
        raw_df.filter(F.col("kind") == "marc"), site.marc_encoding
    )
    xml_records = validate_records(raw_df.filter(F.col("kind") == "marcxml"))
    records = union_all(
        keep_refused_payload(df, *RECORD_COLUMNS)
        for df in (binary_records, xml_records)
    )
    return _with_sequence_number(records, raw_df, "rec_no")


def _build_lookups(data: Delivery, kinds: list[str]) -> DataFrame:
    """Return the ``lookups`` table with the entries for ``kinds`` replaced by rows from the worksheet files."""
    lookups = data.table("lookups")
    dfs = (
        read_copy_text(data.exports(kind), LOOKUP_SCHEMAS[kind]).withColumn(
            "kind", F.lit(kind)
        )
        for kind in kinds
    )
    entries = assign_ids(
        union_all(dfs), RECORD_KEY, next_id(lookups, "entry_no"), "entry_no"
    )
    return union_all([lookups.filter(~F.col("kind").isin(kinds)), entries])


def delivery_import(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Ingest all raw exports and worksheets into input tables, and count each file's records by status.

    Publishes whichever of ``holdings``, ``patrons``, ``incoming_records``, ``record_merges`` and ``lookups`` have
    files, quarantining unreadable records. Downstream jobs use the published version as their first data folder.
    """
    data = Delivery(spark, data_dir)

    def get_available_kinds(*kinds: str) -> list[str]:
        return [
            kind for kind in kinds if data.has("export_records") or data.has_files(kind)
        ]

    with Workspace(spark, out_dir).publish("delivery_import") as out:
        tables = {}
        if get_available_kinds("holdings"):
            tables["holdings"] = _build_holdings(data.exports("holdings"))
        if get_available_kinds("patrons"):
            raw_df = data.exports("patrons")
            tables["patrons"] = _with_sequence_number(
                read_header_csv(raw_df, PATRON_FILE), raw_df, "row_no"
            )
        if kinds := get_available_kinds(*SOURCES["incoming_records"]):
            tables["incoming_records"] = _build_incoming_records(
                data.exports(*kinds), site
            )
        if data.has_files("merges"):
            tables["record_merges"] = read_copy_text(
                data.exports("merges"), RECORD_MERGES
            )
        if kinds := [kind for kind in LOOKUP_SCHEMAS if data.has_files(kind)]:
            tables["lookups"] = _build_lookups(data, kinds)
        if not tables:
            raise FileNotFoundError(f"No export files in {', '.join(data.folders)}")
        for name, df in tables.items():
            out.split(
                name,
                data.with_skipped_files(df, *SOURCES[name]),
                imported=is_accepted(),
            )

    statuses = union_all(
        out.read(name).select(F.lit(name).alias("table_name"), "file_name", REASON)
        for name in tables
    )
    file_records = statuses.dropna(subset="file_name")
    return file_records.groupBy("table_name", "file_name", status()).agg(
        F.count("*").alias("n_records")
    )
