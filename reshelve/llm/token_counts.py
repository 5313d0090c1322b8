"""Compute exact corpus token statistics for any context limit from a histogram of tokenized document lengths."""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.llm.tokens import token_udf
from reshelve.operators.tuning import repartition_small_input
from reshelve.storage.scratch import materialize

# Suffix sums are partitioned into bands of this many lengths. Texts have under 2**31 tokens, giving under 2**18 bands.
LENGTHS_PER_BAND = 1 << 13


def _lengths(documents: list[np.ndarray]) -> pa.Array:
    return pa.array([len(token_ids) for token_ids in documents], pa.int64())


def _truncated_token_total(limit: Column) -> Column:
    """Return the token total after truncating documents to ``limit``. Evaluate on the smallest length >= ``limit``."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + F.least(limit, F.col("n_tokens")) * F.col("docs_at_least")
    )


def length_histogram(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct tokenized length ``n_tokens``, with its ``n_docs`` count and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` sum over documents of at least that length, ``quantile`` is the fraction
    of documents of at most that length, and ``truncated_tokens`` is the corpus token total with that length as the
    context limit. Every row also has ``total_docs`` and ``total_tokens``.

    Only ``text`` is read. Null and empty texts have length 0, duplicate rows are counted separately, texts are encoded
    without truncation or special tokens, and empty input returns no rows.
    """
    token_count = token_udf(docs_df.sparkSession, _lengths, "long", tokenizer_path)
    counts_df = (
        repartition_small_input(docs_df)
        .select(token_count.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    counts_df = materialize(counts_df).withColumn(
        "band", F.expr(f"n_tokens div {LENGTHS_PER_BAND}")
    )
    aggregates = {
        "docs": F.sum("n_docs"),
        "tokens": F.sum(F.col("n_docs") * F.col("n_tokens")),
    }

    descending_window = Window.orderBy(F.desc("band"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands_df = counts_df.groupBy("band").agg(
        *(total.alias(name) for name, total in aggregates.items())
    )
    bands_df = bands_df.select(
        "band",
        *(
            (F.sum(name).over(descending_window) - F.col(name)).alias(f"{name}_above")
            for name in aggregates
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"total_{name}")
            for name in aggregates
        ),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    cumulative_df = counts_df.join(F.broadcast(bands_df), "band").select(
        "n_tokens",
        "n_docs",
        *(
            (total.over(band_window) + F.col(f"{name}_above")).alias(f"{name}_at_least")
            for name, total in aggregates.items()
        ),
        "total_docs",
        "total_tokens",
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return cumulative_df.withColumns(
        {
            "quantile": docs_at_most / F.col("total_docs"),
            "truncated_tokens": _truncated_token_total(F.col("n_tokens")),
        }
    )


def truncation_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count retained tokens (``truncated_tokens``) and truncated documents (``truncated_docs``) per ``context_limit``."""
    limit = F.col("context_limit")
    exploded_df = histogram_df.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    candidates_df = exploded_df.filter(
        (F.col("n_tokens") > limit) | (F.col("docs_at_least") == F.col("n_docs"))
    )
    return candidates_df.groupBy("context_limit").agg(
        F.min_by(_truncated_token_total(limit), "n_tokens").alias("truncated_tokens"),
        F.max(
            F.when(F.col("n_tokens") > limit, F.col("docs_at_least")).otherwise(0)
        ).alias("truncated_docs"),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded_df = histogram_df.withColumn(
        "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
    )
    candidates_df = exploded_df.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates_df.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
