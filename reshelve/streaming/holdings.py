"""Stream incoming holdings into the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.operators.joins import flag_matches
from reshelve.operators.screening import (
    REASON,
    filter_accepted,
    count_duplicate_keys,
    count_by_key,
    reject,
    status,
)
from reshelve.operators.shaping import union_all
from reshelve.plans.holdings import (
    DUPLICATE,
    validate_holding_rows,
    write_validated_holdings,
)
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace
from reshelve.streaming.journal import Journal


def read_staged_holdings(journal: Journal) -> DataFrame:
    """Read the current staging table: accepted holdings that have not been retracted."""
    return journal.read("screened", "kept").join(
        journal.read("withdrawn").select("hseq"), "hseq", "left_anti"
    )


def read_duplicate_holdings(journal: Journal) -> DataFrame:
    """Read all duplicate holdings, whether rejected on arrival or retracted later."""
    retracted = journal.read("screened", "kept").join(
        journal.read("withdrawn").select("hseq"), "hseq", "left_semi"
    )
    return journal.read("screened", "duplicates").unionByName(
        retracted.withColumn(REASON, F.lit(DUPLICATE))
    )


def _find_retracted_holdings(
    duplicate_keys: DataFrame, new_holdings: DataFrame
) -> DataFrame:
    """Find previously accepted holdings whose barcode was unique until this micro-batch.

    The state for each barcode stores the XOR of all its ``hseq`` values. XORing out this batch's values leaves the
    ``hseq`` of the single earlier holding, which avoids reading previous output.
    """
    batch_stats = count_by_key(
        filter_accepted(new_holdings), "barcode", F.bit_xor("hseq")
    ).toDF("barcode", "n_arrived", "arrived_xor")
    newly_duplicated = duplicate_keys.join(batch_stats, "barcode").filter(
        "n_rows - n_arrived = 1"
    )
    return newly_duplicated.selectExpr("hseq_xor ^ arrived_xor as hseq", "barcode")


def stream_holdings_quarantine(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    every: str | None = None,
) -> DataFrame:
    """Maintain a staging table with unique barcodes, retracting an accepted holding as soon as a duplicate arrives.

    The streaming state stores a count and an XOR per barcode. There is no watermark because duplicates can arrive
    arbitrarily late. Returns all holdings staged or quarantined so far.
    """
    journal = Journal(Workspace(spark, out_dir), "stream_holdings_quarantine")
    holdings = validate_holding_rows(Delivery(spark, data_dir).stream("holdings"), site)
    duplicate_counts = count_duplicate_keys(
        filter_accepted(holdings), "barcode", F.bit_xor("hseq").alias("hseq_xor")
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        batch = materialize(batch)
        duplicate_keys = batch.dropna(subset="n_rows").select(*duplicate_counts.columns)
        new_holdings = batch.filter(F.col("n_rows").isNull()).select(*holdings.columns)
        flagged = flag_matches(
            new_holdings,
            "barcode",
            duplicate_keys.select("barcode"),
            "repeated",
            spread_by="hseq",
        )
        write_validated_holdings(
            draft, reject(flagged, F.col("repeated"), DUPLICATE).drop("repeated")
        )
        draft.write("withdrawn", _find_retracted_holdings(duplicate_keys, new_holdings))

    journal.follow(union_all([holdings, duplicate_counts]), process_batch, every)
    current = read_staged_holdings(journal).unionByName(
        read_duplicate_holdings(journal)
    )
    return current.select("hseq", "barcode", status("kept"))
