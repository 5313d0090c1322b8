"""Streaming ingestion of a patron feed with late and duplicate rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import SITE, Site
from reshelve.functions.arrow import register_module_by_value
from reshelve.functions.text import clean_phone
from reshelve.operators.screening import REASON
from reshelve.plans.patrons import MISSING_ID, map_profiles
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Draft, Workspace
from reshelve.streaming.journal import Journal


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``row_no``.

    Streaming ``dropDuplicates`` removes nothing before its shuffle, so a heavily duplicated row would overload a task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["row_no"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def stream_patron_latest(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    site: Site = SITE,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each patron's latest version. Late-arriving older rows never overwrite newer ones.

    Spark's state holds the row numbers seen and each patron's latest row. Rows without a patron id are quarantined.
    """
    delivery = Delivery(spark, data_dir)
    journal = Journal(Workspace(spark, out_dir), "stream_patron_latest")
    is_missing_id = F.col("patron_id").isNull()
    version = F.struct(
        "row_no", "last_name", "first_name", "email", "phone", "l_profile"
    )
    feed = delivery.stream("patrons").select(
        "patron_id", "row_no", version.alias("version")
    )
    latest_patrons = (
        feed.mapInArrow(_deduplicate_locally, feed.schema)
        .dropDuplicates(["row_no"])
        .groupBy(
            "patron_id", F.when(is_missing_id, F.col("row_no")).alias("nameless_row")
        )
        .agg(
            F.max_by("version", "row_no").alias("version"),
            F.count("*").alias("n_versions"),
        )
        .select("patron_id", "version.*", "n_versions")
    )

    def upsert_patrons(batch: DataFrame, out: Draft) -> None:
        updates = materialize(batch)
        out.write(
            "quarantine",
            updates.filter(is_missing_id).withColumn(REASON, F.lit(MISSING_ID)),
        )
        patrons = map_profiles(
            updates.filter(~is_missing_id), delivery.table("lookups"), site
        )
        day_phone = clean_phone("phone").alias("day_phone")
        columns = [
            "patron_id",
            "row_no",
            "last_name",
            "first_name",
            "email",
            day_phone,
            "profile",
            "n_versions",
        ]
        journal.upsert(out, "current_patrons", patrons.select(*columns), ["patron_id"])

    journal.follow(latest_patrons, upsert_patrons, every)
    return journal.current("current_patrons")


register_module_by_value(__name__)
