"""Tests for lookup joins and ID assignment, the two operators that all jobs rely on to stay distributed."""

import random

import pytest
from pyspark.sql import functions as F

from reshelve.operators.joins import flag_matches, lookup_join
from reshelve.operators.numbering import assign_ids, next_id
from reshelve.operators.tuning import repartition_small_input
from reshelve.storage.scratch import materialize
from tests.support import get_query_plan, session_settings, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return materialize(spark.range(30_000).select("id", key.alias("key")))


@pytest.fixture
def lookup(spark):
    keys_df = spark.range(0, 30_000, 7).union(spark.range(7, 8))
    return materialize(
        keys_df.select(
            F.col("id").alias("key"), F.monotonically_increasing_id().alias("found")
        )
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_query_plan(joined_df) and joined_df.columns[:2] == [
        "id",
        "key",
    ]
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup, "key", how), *joined_df.columns
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, lookup):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            skewed, lookup.dropDuplicates(["key"]), "key", spread_by="id"
        )
        partition_sizes = [
            size
            for _, size, _ in collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).agg(
                    F.count("*"), F.max("found")
                )
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6


def test_detects_hot_keys_from_lookup_counts_without_scanning_input(
    spark, skewed, computed
):
    counts_df = materialize(skewed.groupBy("key").agg(F.count("*").alias("n")))
    computed.clear()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            skewed, counts_df, "key", spread_by="id", stored=True, counted_by="n"
        )
        partition_stats = collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"))
        )
    assert [set(df.inputFiles()) for df in computed] == [set(counts_df.inputFiles())]
    assert max(size for _, size, _ in partition_stats) < 30_000 / 6
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(counts_df, "key", "left"), *joined_df.columns
    )


def test_broadcasts_lookup_only_when_measured_size_is_below_threshold(spark, skewed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        duplicate_keys_df = skewed.groupBy("key").count().filter("count > 1")
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(skewed, duplicate_keys_df, "key")
        )
        assert "Broadcast" not in get_query_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
        )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError):
        lookup_join(skewed, lookup, "key", "full")
    with pytest.raises(TypeError):
        lookup_join(skewed, lookup.withColumn("key", F.col("key").cast("int")), "key")


def test_null_keys_never_match(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key long")
    keys_df = spark.createDataFrame([(1,), (None,)], "id long")
    assert collect_sorted_tuples(flag_matches(df, "key", keys_df, "known")) == [
        (1, True),
        (2, False),
        (None, False),
    ]


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_ids_follow_code_point_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (rng.choice(["same", "same", "", "Z", "é", "～", "😀", str(number)]), number)
        for number in range(2000)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        df = spark.createDataFrame(
            rng.sample(rows, len(rows)), "label string, number long"
        )
        numbered_df = assign_ids(df, ["label", "number"], start=2**40)
    assert collect_sorted_tuples(numbered_df) == [
        (*row, row_id) for row_id, row in enumerate(sorted(rows), 2**40)
    ]


def test_id_assignment_handles_empty_input(spark):
    empty_df = spark.range(0).toDF("key")
    assert assign_ids(empty_df, ["key"]).count() == 0
    assert next_id(empty_df, "key") == 1


def test_repartitions_only_inputs_with_too_few_files(spark):
    df = spark.range(100_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    assert "Exchange" in get_query_plan(
        repartition_small_input(materialize(df.coalesce(1)))
    )
    assert "Exchange" not in get_query_plan(repartition_small_input(materialize(df)))
