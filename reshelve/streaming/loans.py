"""Streaming jobs for loans before and after the cutover: legacy system reports and target system circulations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.values import utc_day
from reshelve.operators.joins import flag_matches, lookup_join
from reshelve.plans.loans import LOAN_CELLS, build_checkouts
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.reports import (
    data_lines,
    read_report_csv,
    report_headers,
    report_rejects,
)
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace
from reshelve.streaming.index import read_matching_buckets, write_indexed
from reshelve.streaming.journal import Journal

REQUEST_KEY = ["patron_barcode", "barcode", "checkout_time", "due_date"]


def _join_headers(
    lines: DataFrame, headers: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(
        lines, headers.select("file_name"), "file_name", how, spread_by="rec_no"
    )


def read_pending_lines(journal: Journal) -> DataFrame:
    """Return the report lines whose file header has not arrived yet."""
    return _join_headers(
        journal.read("early_lines"), journal.read("headers"), "left_anti"
    )


def stream_loan_checkouts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    every: str | None = None,
) -> DataFrame:
    """Convert streaming loan report lines to checkout requests and write them, deduplicated, to an ``outbox``.

    Lines that arrive before their header are buffered in a table. A stream-stream join would instead keep every line
    in state indefinitely and send all lines of a file to one task. Headers, buffered lines and the outbox are looked up
    by key, so a batch does not scan their history. Returns each request so far with how often it was reported.
    """
    journal = Journal(Workspace(spark, out_dir), "stream_loan_checkouts")

    def write_requests(batch: DataFrame, out: Draft) -> None:
        journal.append(out, "headers", report_headers(batch), ["file_name"])
        new_headers = out.read("headers")
        lines = data_lines(batch)
        headers = new_headers.unionByName(
            journal.earlier("headers", lines, like=new_headers)
        )
        journal.append(
            out,
            "early_lines",
            _join_headers(lines, headers, "left_anti"),
            ["file_name"],
        )
        lines = lines.unionByName(
            journal.earlier("early_lines", new_headers, like=lines)
        )

        report = read_report_csv(_join_headers(lines, headers), LOAN_CELLS, headers)
        out.write("error_log", report_rejects(report))
        requests = (
            build_checkouts(report, site)
            .fillna("")
            .groupBy(*REQUEST_KEY, "permit_override")
        )
        out.write(
            "reported",
            requests.agg(
                F.count("*").alias("n_lines"), F.min("file_name").alias("first_file")
            ),
        )
        reported = out.read("reported").drop("n_lines")
        new_requests = reported.join(
            journal.earlier("outbox", reported, like=reported), REQUEST_KEY, "left_anti"
        )
        journal.append(out, "outbox", new_requests, REQUEST_KEY)

    loan_stream = (
        Delivery(spark, data_dir)
        .stream("export_records")
        .filter(F.col("kind") == "loans")
    )
    journal.follow(loan_stream.select(*RECORD_KEY, "line"), write_requests, every)
    aggregations = F.sum("n_lines").alias("n_lines"), F.min("first_file").alias(
        "first_file"
    )
    return journal.read("reported").groupBy(*REQUEST_KEY).agg(*aggregations)


def stream_cutover_activity(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    every: str | None = None,
) -> DataFrame:
    """Count checkouts per UTC day, and how many are on the library's trial copies, which a reload would delete.

    Each batch is aggregated separately and added to the stored daily counts. Late rows therefore always count towards
    their event date, and a copy that only becomes a hot key later is still distributed across several tasks.
    """
    delivery = Delivery(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    journal = Journal(workspace, "stream_cutover_activity")

    def index_copies(out: Draft) -> None:
        library_copies = delivery.table("copies").filter(
            F.col("circ_lib") == site.library
        )
        write_indexed(
            out,
            "copies",
            library_copies.select(F.col("id").alias("target_copy")),
            ["target_copy"],
        )

    trial_index = workspace.once(
        "trial_copies", [delivery.stamp("copies"), str(site.library)], index_copies
    )

    def update_daily_counts(batch: DataFrame, out: Draft) -> None:
        trial_copies = read_matching_buckets([trial_index], "copies", batch)
        checkouts = flag_matches(
            batch, "target_copy", trial_copies, "at_risk", spread_by="id", stored=True
        )
        counts = materialize(
            checkouts.groupBy(utc_day("xact_start").alias("day")).agg(
                F.count("*").alias("n_checkouts"),
                F.count_if("at_risk").alias("n_at_risk"),
                F.count_if(F.col("at_risk") & F.col("checkin_time").isNull()).alias(
                    "n_open_at_risk"
                ),
            )
        )
        by_day = counts.unionByName(
            journal.earlier("daily_counts", counts, like=counts)
        ).groupBy("day")
        journal.upsert(
            out,
            "daily_counts",
            by_day.agg(*(F.sum(name).alias(name) for name in counts.columns[1:])),
            ["day"],
        )

    journal.follow(
        delivery.stream("circulations").dropna(subset="xact_start"),
        update_daily_counts,
        every,
    )
    return journal.current("daily_counts")
