"""Tests that the approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reshelve.operators.sketches import (
    build_bloom_filter,
    find_frequent_keys,
    might_contain,
)
from reshelve.plans.estimates import (
    barcode_collision_screen,
    distinct_keys_estimate,
    price_quantiles_estimate,
)
from reshelve.storage.scratch import materialize
from tests.brute_force import formats
from tests.support import (
    list_data_files,
    read_published_stage,
    read_table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("checked_writes")


def get_holdings_by_location(folder):
    holdings = defaultdict(list)
    for holding in read_table(folder, "holdings"):
        holdings[(holding["l_location"] or "").strip(" ").upper()].append(holding)
    return holdings


def test_distinct_counts_are_within_five_percent(spark, delivery):
    groups = {
        ("location", name): rows
        for name, rows in get_holdings_by_location(delivery).items()
    }
    groups["all", ""] = read_table(delivery, "holdings")
    estimates = collect_sorted_tuples(distinct_keys_estimate(spark, delivery))
    assert [row[:2] for row in estimates] == sorted(groups)
    for scope, location, n_rows, *approx_counts in estimates:
        rows = groups[scope, location]
        linked_rows = [row for row in rows if row["egid"] is not None]
        distinct_keys = [
            {(row["l_barcode"] or "").strip(" ") for row in rows} - {""},
            {row["egid"] for row in linked_rows},
            {
                (row["egid"], row["l_call_num"].strip(" "))
                for row in linked_rows
                if row["l_call_num"] is not None
            },
        ]
        assert n_rows == len(rows)
        assert all(
            abs(estimate - len(exact)) <= max(3, 0.05 * len(exact))
            for estimate, exact in zip(approx_counts, distinct_keys)
        )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, delivery):
    parsed = {
        name: [formats.price(row["l_price"]) for row in rows]
        for name, rows in get_holdings_by_location(delivery).items()
    }
    prices = {
        name: valid
        for name, values in parsed.items()
        if (valid := [value for value in values if value is not None])
    }
    estimates = collect_sorted_tuples(price_quantiles_estimate(spark, delivery))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(values)) for name, values in prices.items()
    )
    for location, n_prices, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in prices[location]
            assert (
                sum(price <= quantile for price in prices[location])
                >= (probability - 0.01) * n_prices
            )
            assert (
                sum(price < quantile for price in prices[location])
                <= (probability + 0.01) * n_prices
            )


def test_barcode_filter_has_no_false_negatives_and_is_smaller_than_barcode_list(
    spark, delivery, tmp_path
):
    existing_barcodes = {
        copy["barcode"]
        for copy in read_table(delivery, "copies")
        if not copy["deleted"]
    } - {None}
    counts = Counter(
        (holding["l_barcode"] or "").strip(" ")
        for holding in read_table(delivery, "holdings")
    )
    del counts[""]
    actual = collect_sorted_tuples(
        barcode_collision_screen(spark, delivery, str(tmp_path))
    )
    assert [row[:2] for row in actual] == sorted(counts.items())
    flagged_barcodes = {barcode for barcode, _, might_exist in actual if might_exist}
    assert flagged_barcodes >= counts.keys() & existing_barcodes
    assert len(flagged_barcodes - existing_barcodes) <= max(
        5, 0.01 * len(counts.keys() - existing_barcodes)
    )
    filter_files = list_data_files(
        read_published_stage(spark, tmp_path, "barcode_collision_screen").path(
            "barcode_filter"
        )
    )
    assert sum(path.stat().st_size for path in filter_files) < len(
        "\n".join(existing_barcodes)
    )


def test_bloom_filter_false_positive_rate_stays_low_with_many_keys(spark, as_if_large):
    keys_df = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    flagged_df = might_contain(
        keys_df,
        "key",
        materialize(build_bloom_filter(keys_df.filter("id < 100000"), "key")),
        "hit",
    )
    hit_counts = dict(
        collect_sorted_tuples(
            flagged_df.groupBy(F.col("id") < 100_000).agg(F.count_if("hit"))
        )
    )
    assert hit_counts[True] == 100_000 and hit_counts[False] < 300


def test_frequent_keys_exclude_rare_keys_despite_hash_collisions(spark):
    keys_df = spark.range(100_000).select(
        F.when(F.col("id") < 5, -1)
        .when(F.col("id") < 9, -2)
        .otherwise(F.col("id"))
        .alias("key")
    )
    assert collect_sorted_tuples(find_frequent_keys(keys_df, ["key"], 5, "n")) == [
        (-1, 5)
    ]
