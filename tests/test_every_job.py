"""Invariants for every job: the small- and large-input plans return the same rows, and the query plan scales."""

import re

import pytest

from reshelve import Workspace
from reshelve.cli import JOBS
from reshelve.plans import items
from tests.odd_delivery import TABLE_LAYOUTS, write_fuzzed_delivery
from tests.support import assert_same_rows, get_query_plan, collect_rows, write_delivery

pytestmark = pytest.mark.usefixtures("checked_writes")

# Merged sketches can vary with the partitioning, within the error bounds checked in test_estimates.py.
SKETCHED_COLUMNS = [
    "est_barcodes",
    "est_records",
    "est_call_numbers",
    "p50",
    "p90",
    "p99",
]
JOBS_WITH_GRAND_TOTAL = {"distinct_keys_estimate", "item_publish"}
JOBS_REQUIRING_LABELS = {"circ_modifier_predict", "price_impute"}
EMPTY_INPUT_ROW_COUNTS = {"distinct_keys_estimate": 1, "item_publish": 5}


@pytest.fixture(scope="module")
def distorted(tiny, tmp_path_factory):
    return write_fuzzed_delivery(
        tiny, tmp_path_factory.mktemp("distorted"), seed="every job"
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_delivery(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_LAYOUTS, [])
    )


def run(job_name, spark, data):
    if job_name != "checkout_retry":
        return JOBS[job_name](spark, data)
    out_dir = Workspace(spark).folder
    JOBS["checkout_dispatch"](spark, data, out_dir)
    return JOBS[job_name](spark, data, out_dir)


def test_detects_cross_join_upstream_of_table_write(spark, tiny, monkeypatch):
    original_as_copies = items.as_copies

    def as_copies_with_cross_join(*args, **kwargs):
        return original_as_copies(*args, **kwargs).crossJoin(spark.range(2).drop("id"))

    monkeypatch.setattr(items, "as_copies", as_copies_with_cross_join)
    with pytest.raises(AssertionError, match="NestedLoopJoin|Cartesian"):
        JOBS["item_migration"](spark, tiny)


def test_large_input_plan_returns_same_rows(spark, distorted, request, job_name):
    expected = collect_rows(run(job_name, spark, distorted).drop(*SKETCHED_COLUMNS))
    request.getfixturevalue("as_if_large")
    result_df = run(job_name, spark, distorted)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(result_df),
    )
    assert ("SinglePartition" in get_query_plan(result_df)) == (
        job_name in JOBS_WITH_GRAND_TOTAL
    )
    assert_same_rows(collect_rows(result_df.drop(*SKETCHED_COLUMNS)), expected)


def test_handles_empty_input_tables(spark, empty, job_name):
    if job_name in JOBS_REQUIRING_LABELS:
        with pytest.raises(ValueError, match="no labelled holdings"):
            JOBS[job_name](spark, empty)
    else:
        assert len(
            collect_rows(run(job_name, spark, empty))
        ) == EMPTY_INPUT_ROW_COUNTS.get(job_name, 0)
