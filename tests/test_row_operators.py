"""Edge case tests for the validation, lookup, linking and matching operators."""

from datetime import date

from reshelve.operators.grouping import create_master_groups
from reshelve.operators.links import link_call_numbers, remap_merged_ids
from reshelve.operators.lookups import canonicalize_code, recode_values
from reshelve.operators.matching import assign_control_numbers
from reshelve.operators.screening import (
    filter_accepted,
    exclude_values,
    quarantine_duplicates,
    reject_blank_key,
    filter_rejected,
)
from reshelve.operators.shaping import (
    conform_schema,
    flag_recent,
    insert_missing,
    replace_scope,
)
from reshelve.schemas import INT, LONG, TEXT, columns
from tests.support import collect_sorted_tuples


def test_validation_keeps_first_rejection_reason_and_accepts_nulls(spark):
    keys = ["a", "a", "b", "b", "", "", None, None]
    locations = [None, "shelf", "STAFF", "staff", "staff", None, None, None]
    df = spark.createDataFrame(
        list(zip(range(8), keys, locations)), "id int, key string, place string"
    )
    df = exclude_values(
        reject_blank_key(df, "key", "blank"), "place", ["staff"], "refused"
    )
    df = quarantine_duplicates(df, "key", "twin")
    assert collect_sorted_tuples(filter_accepted(df), "id") == [(2,), (6,), (7,)]
    assert dict(collect_sorted_tuples(filter_rejected(df), "id", "reason")) == {
        0: "twin",
        1: "twin",
        3: "refused",
        4: "blank",
        5: "blank",
    }


def test_lookup_applies_first_match_without_chaining(spark):
    lookup_rows = [
        (2, "a", "late"),
        (1, "a", "b"),
        (None, "a", "unnumbered"),
        (3, "b", None),
        (None, "C", "d"),
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows, "entry_no long, name string, mapped_to string"
    )
    codes_df = spark.createDataFrame(
        list(enumerate(["a", "b", "c", None])), "id int, code string"
    )
    assert collect_sorted_tuples(recode_values(codes_df, "code", lookup_df)) == list(
        enumerate(["b", None, "c", None])
    )
    assert collect_sorted_tuples(
        canonicalize_code(codes_df, "code", lookup_df)
    ) == list(enumerate(["a", "b", "C", None]))


def test_flag_recent_excludes_cutoff_date(spark):
    df = spark.createDataFrame(
        [(date(2012, 2, 29), 9), (date(2012, 3, 1), 9), (None, 9)], "day date, rule int"
    )
    flagged_df = flag_recent(df, "day", "rule", 2, as_of=date(2012, 8, 31), months=6)
    assert [rule for _, rule in collect_sorted_tuples(flagged_df)] == [9, 2, 9]


def test_conform_schema_applies_defaults_only_to_missing_columns(spark):
    staged_df = spark.createDataFrame(
        [("7", None, "x")], "id string, country string, extra string"
    )
    conformed_df = conform_schema(
        staged_df,
        columns(profile=INT, id=LONG, country=TEXT, note=TEXT),
        {"country": "US", "profile": 14},
    )
    assert collect_sorted_tuples(conformed_df) == [(14, 7, None, None)]


def test_replace_and_insert_preserve_rows_with_other_or_null_library(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 5), (2, "b", 6), (3, "c", None), (4, None, 5)],
        "id long, name string, lib int",
    )
    staged_df = spark.createDataFrame(
        [(8, "a", 5), (9, "b", 5), (9, None, 5)], target_df.schema
    )
    assert collect_sorted_tuples(
        replace_scope(target_df, staged_df, "lib", 5), "id"
    ) == [(2,), (3,), (8,), (9,), (9,)]
    assert collect_sorted_tuples(
        insert_missing(target_df, staged_df, ["lib", "name"], 20, "id")
    ) == [*collect_sorted_tuples(target_df), (20, "b", 5)]


def test_merged_ids_are_remapped_one_hop_to_lowest_lead_id(spark):
    merges_df = spark.createDataFrame(
        [(1, 2), (2, 3), (5, 3), (None, 4), (6, None)], "lead_id long, sub_id long"
    )
    items_df = spark.createDataFrame([(3,), (4,), (None,)], "egid long")
    assert collect_sorted_tuples(
        remap_merged_ids(items_df, "egid", merges_df, "record")
    ) == [(3, 2), (4, 4), (None, None)]


def test_link_call_numbers_handles_unique_missing_and_ambiguous_matches(spark):
    call_numbers_df = spark.createDataFrame(
        [(1, "", 7), (2, "B", 7), (3, "B", 7), (4, None, 7)],
        "id long, label string, record long",
    )
    items_df = spark.createDataFrame(
        [("", 7), ("B", 7), ("B", 8), (None, 7)], "label string, record long"
    )
    assert collect_sorted_tuples(link_call_numbers(items_df, call_numbers_df)) == [
        ("", 7, 1, 1),
        ("B", 7, 2, None),
        ("B", 8, 0, -1),
        (None, 7, 0, -1),
    ]


def test_master_selection_ranks_null_quality_first_and_skips_existing_groups(spark):
    records = [
        (1, "a", 5),
        (3, "a", None),
        (2, "a", None),
        (4, "", -(2**31)),
        (5, "", 0),
        (6, "old", 1),
    ]
    pending_df = spark.createDataFrame(
        records, "source long, fingerprint string, quality int"
    )
    groups_df = spark.createDataFrame([("old",), (None,)], "fingerprint string")
    assert collect_sorted_tuples(create_master_groups(pending_df, groups_df, 10)) == [
        (10, "", 5),
        (11, "a", 2),
    ]


def test_generated_control_numbers_avoid_collisions(spark):
    old_ids = [None, "taken", "x", "x", "AUTO-4", "AUTO-1++"]
    records_df = spark.createDataFrame(
        list(enumerate(old_ids, 1)), "id long, old_id string"
    )
    existing_df = spark.createDataFrame(
        [("taken",), ("AUTO-1",), ("X",)], "tcn_value string"
    )
    assert collect_sorted_tuples(
        assign_control_numbers(records_df, existing_df), "id", "outcome", "tcn_value"
    ) == [
        (1, "missing", "AUTO-1+++"),
        (2, "in_use", "AUTO-2"),
        (3, "kept", "x"),
        (4, "claimed", "AUTO-4+"),
        (5, "kept", "AUTO-4"),
        (6, "kept", "AUTO-1++"),
    ]
