"""Tests for the post-load steps: the cutover pipeline, database load files, checkout retries and catalog export."""

import json
from collections import Counter, defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest

from reshelve import Delivery, Workspace
from reshelve.operators.dispatch import read_all_attempts
from reshelve.plans.catalog_export import library_catalog_export
from reshelve.plans.cutover import POST_LOAD_STAGES, cutover_finish, run_cutover
from reshelve.plans.load_files import target_load_files
from reshelve.plans.loans import checkout_dispatch, checkout_retry
from reshelve.plans.stages import overlay
from tests.brute_force import catalog, records
from tests.support import (
    SimulatedCrash,
    read_published_stage,
    read_table,
    collect_rows,
    crash_at_commit,
    collect_sorted_tuples,
    write_delivery,
    write_export,
)

pytestmark = pytest.mark.usefixtures("checked_writes")


def test_cutover_resumes_after_crashes_grants_loans_and_reports_final_state(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    out_dir = str(tmp_path)
    with pytest.raises(RuntimeError, match="needs stage item_migration"):
        run_cutover(spark, data_dir, out_dir, stage="checkout_live_outcomes")
    for stage in POST_LOAD_STAGES:
        with crash_at_commit(stage, after=True), pytest.raises(SimulatedCrash):
            cutover_finish(spark, data_dir, out_dir)
    actual = collect_sorted_tuples(cutover_finish(spark, data_dir, out_dir))
    versions = run_cutover(spark, data_dir, out_dir)
    assert {version.name for version in versions.values()} == {"v000001"}

    final_state = overlay(Delivery(spark, data_dir), versions.values())
    call_number_by_copy = dict(
        collect_sorted_tuples(final_state.table("copies"), "id", "call_number")
    )
    record_by_call_number = dict(
        collect_sorted_tuples(final_state.table("call_numbers"), "id", "record")
    ) | {-1: None}
    master_by_group = dict(
        collect_sorted_tuples(final_state.groups(), "id", "master_record")
    )
    username_by_id = dict(
        collect_sorted_tuples(final_state.table("accounts"), "id", "usrname")
    )
    memberships = collect_sorted_tuples(final_state.memberships())
    group_by_record = {source: group for group, source in reversed(memberships)}
    group_sizes = dict(Counter(group for group, _ in memberships))
    open_loans = collect_sorted_tuples(
        final_state.table("circulations").filter("checkin_time IS NULL"),
        "target_copy",
        "usr",
        "due_date",
    )
    loan_by_copy = {
        copy: (username_by_id.get(user_id), due and due.date())
        for copy, user_id, due in open_loans
    }
    expected = []
    for hseq, barcode, copy in collect_sorted_tuples(
        versions["item_migration"].read("staged_copies"), "hseq", "barcode", "id"
    ):
        record = record_by_call_number[call_number_by_copy[copy]]
        group = group_by_record.get(record)
        group_fields = (
            record,
            group,
            master_by_group.get(group),
            group_sizes.get(group),
        )
        expected.append(
            (
                hseq,
                barcode,
                call_number_by_copy[copy],
                *group_fields,
                *loan_by_copy.get(copy, (None, None)),
            )
        )
    assert actual == expected
    assert sum(row[-2] is not None for row in actual) > 500
    assert (
        versions["checkout_live_outcomes"]
        .read("loans", "refused")
        .filter("reason IS NOT NULL")
        .count()
        > 0
    )


def test_retry_resends_only_failed_requests_and_resumes_without_duplicates(
    spark, tmp_path
):
    data_dir = write_export(
        tmp_path, "loans", {"a.csv": "banner\nCopyID\n1\n1\n1\n1\n"}
    )
    out_dir = str(tmp_path / "out")
    call_count = spark.sparkContext.accumulator(0)

    def make_handler_kwargs(last_successful_line):
        def handle(request):
            call_count.add(1)
            if request["rec_no"] > last_successful_line:
                raise ConnectionError("unavailable")
            return f"up to {last_successful_line}"

        return {"handler_factory": lambda: handle}

    with pytest.raises(RuntimeError, match="nothing to retry"):
        checkout_retry(spark, data_dir, out_dir, **make_handler_kwargs(3))
    checkout_dispatch(spark, data_dir, out_dir, **make_handler_kwargs(3))
    with crash_at_commit("run_2", after=True), pytest.raises(SimulatedCrash):
        checkout_retry(spark, data_dir, out_dir, **make_handler_kwargs(4))
    checkout_retry(spark, data_dir, out_dir, **make_handler_kwargs(4))
    assert collect_sorted_tuples(
        checkout_retry(spark, data_dir, out_dir, **make_handler_kwargs(5)).drop(
            "file_name"
        )
    ) == [
        (3, 1, True, "up to 3", None),
        (4, 2, True, "up to 4", None),
        (5, 3, True, "up to 5", None),
        (6, 3, False, None, "ConnectionError: unavailable"),
    ]
    assert (
        call_count.value
        == read_all_attempts(Workspace(spark, out_dir), "checkout_dispatch", 3).count()
        == 9
    )


def test_exports_records_per_library_with_only_its_own_copies(
    spark, delivery, tmp_path
):
    records_by_id = {
        entry["id"]: entry["record"]
        for entry in catalog.active_target_entries(delivery)
        if entry["id"] != -1
    }
    call_numbers = {row["id"]: row for row in read_table(delivery, "call_numbers")}
    lookups_desc = sorted(
        read_table(delivery, "lookups"), key=lambda entry: -entry["entry_no"]
    )
    location_names = {
        entry["location_id"]: entry["name"]
        for entry in lookups_desc
        if entry["kind"] == "copy_location"
    }
    location_names.pop(None, None)
    active_copies = sorted(
        (copy for copy in read_table(delivery, "copies") if not copy["deleted"]),
        key=lambda copy: copy["id"],
    )
    holdings_fields = defaultdict(list)
    for copy in active_copies:
        call_number = call_numbers.get(copy["call_number"], {})
        create_date = copy["create_date"] and copy["create_date"].date()
        values = [
            location_names.get(copy["location"]),
            call_number.get("label"),
            copy["barcode"],
            copy["price"],
            create_date,
        ]
        subfields = [
            {"code": code, "value": str(value)}
            for code, value in zip("chp9x", values)
            if value is not None
        ]
        field = {"tag": "852", "ind1": " ", "ind2": " ", "subfields": subfields}
        is_xml_safe = records.fits_xml({"leader": None, "datafields": [field]})
        if (
            copy["circ_lib"] is not None
            and records_by_id.get(call_number.get("record"))
            and is_xml_safe
        ):
            holdings_fields[copy["circ_lib"], call_number["record"]].append(field)
    expected = []
    for (library, record_id), fields in sorted(holdings_fields.items()):
        base_record = records.drop_fields(
            records.stamp(records_by_id[record_id], "901", "c", record_id), "852"
        )
        body = records.body(
            base_record | {"datafields": base_record["datafields"] + fields}
        )
        expected.append((library, record_id, len(fields), body))
    assert (
        collect_sorted_tuples(library_catalog_export(spark, delivery, str(tmp_path)))
        == expected
    )

    version = read_published_stage(spark, tmp_path, "library_catalog_export")
    assert version.read("judged_copies", "quarantine").count() == len(
        active_copies
    ) - sum(map(len, holdings_fields.values()))
    files = Path(version.path("collections")).glob("circ_lib=*/part-*")
    collections = [ElementTree.parse(path).getroot() for path in files]
    assert sum(map(len, collections)) == len(expected)


def test_export_is_empty_without_copies(spark, tiny, tmp_path):
    assert (
        collect_rows(
            library_catalog_export(spark, [write_delivery(tmp_path, copies=[]), tiny])
        )
        == []
    )
