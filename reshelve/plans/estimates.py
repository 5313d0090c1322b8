"""Approximate profiling of a holdings export, using sketches whose size is independent of its row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.functions.text import location_key, null_to_empty, trim_spaces
from reshelve.functions.values import parse_money
from reshelve.operators.screening import count_by_key, filter_active
from reshelve.operators.sketches import (
    build_bloom_filter,
    find_frequent_keys,
    might_contain,
)
from reshelve.schemas import MONEY
from reshelve.sources.delivery import Delivery, Folders
from reshelve.storage.workspace import Workspace

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Maximum rank error of a quantile, as a fraction of the row count.
RANK_ERROR = 0.001
HEAVY_HITTER_SHARE = 0.004


def _location() -> Column:
    return null_to_empty(location_key("l_location")).alias("location")


def _barcode() -> Column:
    return F.nullif(trim_spaces("l_barcode"), F.lit(""))


def distinct_keys_estimate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Size a migration in one pass: estimate distinct barcodes, records and call numbers per location and overall.

    The overall estimates come from merging the per-location HyperLogLog sketches.
    """
    has_call_number = F.col("egid").isNotNull() & F.col("l_call_num").isNotNull()
    keys = {
        "est_barcodes": F.when(_barcode().isNotNull(), F.xxhash64(_barcode())),
        "est_records": F.col("egid"),
        "est_call_numbers": F.when(
            has_call_number, F.xxhash64("egid", trim_spaces("l_call_num"))
        ),
    }
    sketches = (
        Delivery(spark, data_dir)
        .table("holdings")
        .groupBy(_location())
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, HLL_LOG_REGISTERS).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    totals = sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)), *(F.hll_union_agg(name) for name in keys)
    )
    combined = sketches.select(F.lit("location").alias("scope"), "*").union(
        totals.select(F.lit("all"), F.lit(""), "*")
    )
    return combined.withColumns({name: F.hll_sketch_estimate(name) for name in keys})


def price_quantiles_estimate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of valid prices per location, without interpolation."""
    cents = (parse_money("l_price") * 100).cast("int").alias("cents")
    prices = Delivery(spark, data_dir).table("holdings").select(_location(), cents)
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "cents", list(percentiles.values()), round(1 / RANK_ERROR)
    )
    summary = prices.groupBy("location").agg(
        F.count("cents").alias("n_prices"), quantiles.alias("cents")
    )
    price_columns = {
        name: (F.col("cents")[i].cast("decimal") / 100).cast(MONEY)
        for i, name in enumerate(percentiles)
    }
    return (
        summary.filter(F.col("n_prices") > 0).withColumns(price_columns).drop("cents")
    )


def heavy_keys_estimate(
    spark: SparkSession, data_dir: Folders, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Detect catch-all records and placeholder barcodes and labels: values in at least ``min_share`` of holdings."""
    holdings = Delivery(spark, data_dir).table("holdings")
    keys = {
        "egid": F.col("egid").cast("string"),
        "l_barcode": trim_spaces("l_barcode"),
        "l_call_num": trim_spaces("l_call_num"),
    }
    values = (
        holdings.withColumns(keys)
        .unpivot([], list(keys), "column_name", "value")
        .dropna()
    )
    return find_frequent_keys(
        values, values.columns, min_share * holdings.count(), "est_rows"
    )


def barcode_collision_screen(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Check holding barcodes against a Bloom filter of active target barcodes; only hits need an exact check.

    The filter is written as ``barcode_filter``, so that later exports can be checked without reading the target.
    """
    data = Delivery(spark, data_dir)
    with Workspace(spark, out_dir).publish("barcode_collision_screen") as out:
        out.write(
            "barcode_filter",
            build_bloom_filter(filter_active(data.table("copies")), "barcode"),
        )
    barcodes = count_by_key(
        data.table("holdings").select(_barcode().alias("barcode")), "barcode"
    )
    return might_contain(barcodes, "barcode", out.read("barcode_filter"), "maybe_taken")
