"""Size estimation and query plan tuning. None of these helpers affect query results."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's minimum file split size per scan task, which is a lot of work when every row has to be parsed.
MIN_SCAN_BYTES = 4 << 20
MIN_TASK_BYTES = 256 << 10


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files without running a job. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all files behind a DataFrame together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input whose few, small files would leave most cores idle. Other inputs are not shuffled."""
    size_bytes = estimate_source_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if (
        2 * (size_bytes // MIN_SCAN_BYTES + 1) > n_partitions
        or 2 * len(df.inputFiles()) > n_partitions
    ):
        return df
    return df.repartition(n_partitions)


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array as a single expression. ``lit`` would add one expression to the plan per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining it into every filter that references it."""
    return df.withColumn(name, F.explode(F.array(expr)))
