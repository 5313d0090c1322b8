"""Replay the legacy system's open loans as checkouts in the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.arrow import register_module_by_value
from reshelve.functions.barcodes import normalize_loan_barcode
from reshelve.functions.values import parse_date, utc_midnight
from reshelve.operators.dispatch import (
    Handler,
    HandlerFactory,
    dispatch_once,
    retry_failed,
)
from reshelve.operators.joins import flag_matches, lookup_join
from reshelve.operators.numbering import assign_ids, next_id
from reshelve.operators.screening import (
    REASON,
    filter_accepted,
    count_duplicate_keys,
    is_accepted,
    count_by_key,
    filter_active,
    reject,
    status,
)
from reshelve.operators.shaping import append_aligned, union_all
from reshelve.plans.holdings import get_accepted_barcodes
from reshelve.plans.patrons import user_name
from reshelve.plans.stages import run_stage
from reshelve.sources.cells import RECORD_KEY
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.reports import read_report_csv, report_rejects
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Version, Workspace

# The columns of a loan report: patron, item, checkout date and due date.
LOAN_CELLS = ("PatronId", "CopyID", "TransDate", "DateDue")
# The target's status code for a checked-out copy.
CHECKED_OUT = 1


def build_checkouts(report: DataFrame, site: Site) -> DataFrame:
    """Build one request per accepted report line. The loans already exist, so each may override the target's limits."""
    return filter_accepted(report).select(
        *RECORD_KEY,
        F.col("PatronId").alias("patron_barcode"),
        normalize_loan_barcode("CopyID", site).alias("barcode"),
        F.col("TransDate").alias("checkout_time"),
        F.col("DateDue").alias("due_date"),
        F.lit(1).alias("permit_override"),
    )


def _materialize_requests(data: Delivery, site: Site) -> DataFrame:
    """Materialize the checkout requests so that the reports are parsed only once."""
    return materialize(
        build_checkouts(read_report_csv(data.exports("loans"), LOAN_CELLS), site)
    )


def rehearsal_handler() -> Handler:
    """Return a dry-run handler that makes no external calls: it rejects requests with no patron and echoes the rest."""

    def check_out(request: dict) -> str:
        if not request["patron_barcode"]:
            raise ValueError("the request names no patron")
        return f"{request['barcode']}>{request['patron_barcode']}"

    return check_out


def migrate_loans(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: write the checkout ``requests`` and an ``error_log`` of rejected report lines."""
    report = read_report_csv(data.exports("loans"), LOAN_CELLS)
    out.write("requests", build_checkouts(report, site))
    out.write("error_log", data.with_skipped_files(report_rejects(report), "loans"))


def _dispatch_stage_name(loans: Version, handler_factory: HandlerFactory | None) -> str:
    """Return the stage name. Dry runs get a separate log per version of the requests and never count as a live run."""
    return (
        "checkout_dispatch"
        if handler_factory
        else f"checkout_rehearsal/{loans.name}_requests"
    )


def send_checkouts(
    loans: Version, workspace: Workspace, handler_factory: HandlerFactory | None
) -> DataFrame:
    """Send the requests that have no outcome yet."""
    stage = _dispatch_stage_name(loans, handler_factory)
    return dispatch_once(
        loans.read("requests"),
        RECORD_KEY,
        handler_factory or rehearsal_handler,
        workspace,
        stage,
    )


def loan_migration(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    handler_factory: HandlerFactory | None = None,
) -> DataFrame:
    """Read the open-loan reports, dispatch every loan to a checkout handler, and return the requests.

    Without ``handler_factory`` this is a dry run that makes no external calls.
    """
    workspace = Workspace(spark, out_dir)
    loans = run_stage(
        "loan_migration", migrate_loans, Delivery(spark, data_dir), workspace, site
    )
    send_checkouts(loans, workspace, handler_factory)
    return loans.read("requests")


def checkout_dispatch(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    handler_factory: HandlerFactory | None = None,
) -> DataFrame:
    """Send the checkout requests that have no recorded outcome yet, and return each request's response or error.

    Without ``handler_factory`` this is a dry run that makes no external calls.
    """
    workspace = Workspace(spark, out_dir)
    loans = run_stage(
        "loan_migration", migrate_loans, Delivery(spark, data_dir), workspace, site
    )
    return send_checkouts(loans, workspace, handler_factory).select(
        *RECORD_KEY, "ok", "response", "error"
    )


def checkout_retry(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    handler_factory: HandlerFactory | None = None,
) -> DataFrame:
    """Retry once each checkout whose last attempt failed, and return each request's attempt count and latest outcome.

    ``out_dir`` must match the original run. Without ``handler_factory`` this retries the dry run.
    """
    workspace = Workspace(spark, out_dir)
    loans = run_stage(
        "loan_migration", migrate_loans, Delivery(spark, data_dir), workspace, site
    )
    stage = _dispatch_stage_name(loans, handler_factory)
    latest_outcomes = retry_failed(
        RECORD_KEY, handler_factory or rehearsal_handler, workspace, stage
    )
    return latest_outcomes.select(*RECORD_KEY, "n_attempts", "ok", "response", "error")


def _validate_dates(requests: DataFrame) -> DataFrame:
    """Add ``lent_on`` and ``due_on``, and reject a request unless both parse and ``lent_on <= due_on``."""
    parsed = requests.withColumns(
        {"lent_on": parse_date("checkout_time"), "due_on": parse_date("due_date")}
    )
    return reject(
        parsed, ~(F.col("lent_on") <= F.col("due_on")).eqNullSafe(True), "bad_dates"
    )


def _reject_superseded(requests: DataFrame) -> DataFrame:
    """Reject all but the latest accepted request per barcode, since an item can have only one open loan."""
    requests = materialize(requests)
    sort_key = F.struct("lent_on", *RECORD_KEY)
    duplicate_barcodes = count_duplicate_keys(
        filter_accepted(requests), "barcode", F.max(sort_key).alias("_latest")
    ).drop("n_rows")
    with_latest = lookup_join(requests, duplicate_barcodes, "barcode")
    return reject(with_latest, sort_key != F.col("_latest"), "superseded").drop(
        "_latest"
    )


def loan_precheck(
    spark: SparkSession, data_dir: Folders, site: Site = SITE
) -> DataFrame:
    """Validate loans before loading, flagging unknown patrons, unknown items, invalid dates and duplicate checkouts."""
    data = Delivery(spark, data_dir)
    requests = _materialize_requests(data, site)
    card_numbers = (
        data.table("patrons")
        .select(user_name())
        .union(data.cards().select("barcode"))
        .distinct()
    )
    items = get_accepted_barcodes(data.table("holdings"), site)
    loans = flag_matches(requests, "patron_barcode", card_numbers, "known")
    loans = lookup_join(loans, items, "barcode", typical_rows=requests)
    loans = reject(loans, ~F.col("known"), "unknown_patron")
    loans = _validate_dates(reject(loans, F.col("hseq").isNull(), "unknown_item"))
    validated = _reject_superseded(
        loans.select(*RECORD_KEY, "barcode", "hseq", "lent_on", REASON)
    )
    return validated.select(*RECORD_KEY, "hseq", status("ready"))


def _validate_against_target(requests: DataFrame, data: Delivery) -> DataFrame:
    """Resolve each request to its ``usr`` and ``target_copy``, and reject those that the target cannot accept."""
    on_loan = (
        data.table("circulations")
        .filter(F.col("checkin_time").isNull())
        .select("target_copy")
        .distinct()
    )
    copies = filter_active(data.table("copies")).select("id", "barcode")
    cards = data.cards().select("usr", "barcode").toDF("id", "patron_barcode")
    unambiguous_id = F.when(F.min("id") == F.max("id"), F.min("id"))
    users = count_by_key(
        cards, "patron_barcode", unambiguous_id.alias("usr")
    ).withColumnRenamed("n_rows", "n_cards")

    # Aggregate requests together with copies, so that only barcodes present in both are materialized and joined.
    copies_and_requests = union_all(
        [copies, requests.select("barcode", F.lit(True).alias("requested"))]
    )
    agg_exprs = [
        F.count("requested").alias("n_requests"),
        F.min("id").alias("oldest"),
        unambiguous_id.alias("target_copy"),
    ]
    items = count_by_key(copies_and_requests, "barcode", *agg_exprs).filter(
        "n_requests > 0 AND n_requests < n_rows"
    )
    items = flag_matches(items, "oldest", on_loan, "on_loan", spread_by="oldest").drop(
        "oldest", "n_requests"
    )

    loans = lookup_join(requests, users, "patron_barcode")
    loans = lookup_join(loans, items, "barcode", typical_rows=requests)
    loans = reject(loans, F.col("n_cards").isNull(), "unknown_patron")
    loans = reject(loans, F.col("usr").isNull(), "ambiguous_patron")
    loans = reject(loans, F.col("n_rows").isNull(), "unknown_item")
    loans = reject(loans, F.col("target_copy").isNull(), "ambiguous_item")
    loans = reject(_validate_dates(loans), F.col("on_loan"), "already_out")
    return _reject_superseded(
        loans.select(
            *RECORD_KEY, "barcode", "usr", "target_copy", "lent_on", "due_on", REASON
        )
    )


def replay_loans(out: Draft, data: Delivery, site: Site) -> None:
    """Stage: write the validated ``loans``, the ``new_circulations``, and the updated copies and circulations."""
    copies = data.table("copies")
    circulations = data.table("circulations")
    loans = _validate_against_target(_materialize_requests(data, site), data)
    out.split("loans", loans, granted=is_accepted(), otherwise="refused")
    first_id = next_id(circulations)
    accepted = out.read("loans", "granted")
    flagged_copies = flag_matches(
        copies, "id", accepted.select("target_copy"), "lent", spread_by="id"
    )
    copy_status = F.when(F.col("lent"), CHECKED_OUT).otherwise(F.col("status"))
    out.write("copies", flagged_copies.withColumn("status", copy_status).drop("lent"))

    end_of_due_day = utc_midnight("due_on") + F.expr("INTERVAL 86399 SECONDS")
    new_circulations = assign_ids(
        accepted, ["lent_on", *RECORD_KEY], first_id
    ).withColumns(
        {
            "xact_start": utc_midnight("lent_on"),
            "due_date": end_of_due_day,
            "copy_status": F.lit(CHECKED_OUT),
        }
    )
    out.write("new_circulations", new_circulations)
    out.write("circulations", append_aligned(circulations, new_circulations))


def checkout_live_outcomes(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Replay the open loans directly on the target tables, returning new circulations, copy statuses and rejections.

    This is the bulk alternative to one service call per loan. A loan is rejected unless its card and barcode resolve
    to exactly one user and one copy, its dates are valid, the copy is not checked out, and no later loan supersedes it.
    """
    with Workspace(spark, out_dir).publish("checkout_live_outcomes") as out:
        replay_loans(out, Delivery(spark, data_dir), site)
    return union_all(
        [out.read("new_circulations"), out.read("loans", "refused")]
    ).select(
        *RECORD_KEY,
        status("checked_out"),
        "usr",
        "target_copy",
        F.col("id").alias("circulation_id"),
        "xact_start",
        "due_date",
        "copy_status",
    )


register_module_by_value(__name__)
