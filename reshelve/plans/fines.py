"""Reports on the legacy system's outstanding fines, for staff to act on. Nothing is billed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.barcodes import normalize_fine_barcode
from reshelve.functions.text import compose_note, has_text
from reshelve.functions.values import sum_amounts, parse_money
from reshelve.operators.numbering import sort_rows
from reshelve.operators.screening import filter_accepted, status
from reshelve.plans.holdings import get_accepted_barcodes
from reshelve.plans.patrons import screen_patrons
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.reports import read_report_csv, repeats_header, report_rejects
from reshelve.storage.workspace import Draft, Workspace

# Fine report columns: item, note, details appended to the note, and amount.
NOTE_DETAILS = ("Title", "Author", "CallNumber", "Isbn")
FINE_CELLS = ("CopyID", "FineNote", *NOTE_DETAILS, "OutstandingFine")


def build_fines(report: DataFrame, site: Site) -> DataFrame:
    """Return the item ``barcode``, composed ``note`` and unparsed ``amount`` of each accepted report line."""
    return filter_accepted(report).select(
        *RECORD_KEY,
        normalize_fine_barcode("CopyID", site).alias("barcode"),
        compose_note("FineNote", *NOTE_DETAILS).alias("note"),
        F.col("OutstandingFine").alias("amount"),
    )


def report_fines(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: write the ``fines`` table, a printable version in input order, and an ``error_log`` of rejected lines."""
    report = read_report_csv(data.exports("fines"), FINE_CELLS)
    out.write("fines", build_fines(report, site))
    out.write("error_log", data.with_skipped_files(report_rejects(report), "fines"))
    fine_text = F.concat_ws("", "barcode", F.lit("\n"), "note", "amount", F.lit("\n"))
    out.export(
        "fines_text",
        sort_rows(out.read("fines"), RECORD_KEY).select(fine_text).write.text,
    )


def fines_report(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Read the outstanding-fine reports and list each fine's item barcode, note and amount."""
    with Workspace(spark, out_dir).publish("fines_report") as out:
        report_fines(out, Delivery(spark, data_dir), site)
    return out.read("fines")


def _aggregate_balances(
    fines: DataFrame, group_key: Column, amount_col: str
) -> DataFrame:
    return (
        fines.withColumn("owed", parse_money(amount_col))
        .groupBy(group_key)
        .agg(
            F.count("*").alias("n_fines"),
            F.count_if(F.col("owed").isNull()).alias("n_unreadable"),
            sum_amounts("owed").alias("balance"),
        )
    )


def fine_balances(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Sum the outstanding fines per item barcode, adding the holding's ``hseq`` if the item will be migrated."""
    data = Delivery(spark, data_dir)
    fines = build_fines(read_report_csv(data.exports("fines"), FINE_CELLS), site)
    balances = _aggregate_balances(fines, F.col("barcode"), "amount")
    return balances.join(
        get_accepted_barcodes(data.table("holdings"), site), "barcode", "left"
    )


def patron_fine_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sum the outstanding fines per patron, to show how much is owed by patrons who will not be migrated.

    ``patron_status`` is ``loaded``, the patron's rejection reason, or ``unknown`` if no exported patron matches the
    card number exactly. Fines without a patron id cannot be attributed, so they are summed under '' with the status
    ``unattributed``. Header rows repeated within a report are ignored.
    """
    data = Delivery(spark, data_dir)
    fines = filter_accepted(
        read_report_csv(data.exports("fines"), ["PatronId", "OutstandingFine"])
    )
    patron_barcode = (
        F.when(has_text("PatronId"), F.col("PatronId"))
        .otherwise("")
        .alias("patron_barcode")
    )
    balances = _aggregate_balances(
        fines.filter(~repeats_header()), patron_barcode, "OutstandingFine"
    )
    patrons = screen_patrons(
        data.table("patrons").select("row_no", "patron_id"), data.table("accounts")
    )
    statuses = (
        patrons.select("usrname", status("loaded"))
        .distinct()
        .toDF("patron_barcode", "patron_status")
    )
    unmatched_status = F.when(F.col("patron_barcode") == "", "unattributed").otherwise(
        "unknown"
    )
    with_status = balances.join(statuses, "patron_barcode", "left")
    return with_status.withColumn(
        "patron_status", F.coalesce("patron_status", unmatched_status)
    )
