"""Test that load stages avoid recomputation and handle edge cases consistently on small and large inputs.

All barcodes, cards and loan reports are synthetic.
"""

import json
import re
from pathlib import Path

import pytest

from reshelve.plans.call_numbers import call_numbers_consolidate
from reshelve.plans.items import item_migration
from reshelve.plans.load_files import target_load_files
from reshelve.plans.loans import checkout_live_outcomes
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import MANIFEST
from tests.support import (
    SimulatedCrash,
    count_table_reads,
    get_query_plan,
    read_published_stage,
    crash_at_commit,
    collect_sorted_tuples,
    write_delivery,
    write_export,
)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_item_migration_avoids_redundant_table_scans(spark, tiny, computed):
    item_migration(spark, tiny)
    assert count_table_reads("screened", computed) == 3
    assert count_table_reads("record_merges", computed) == 1


def test_call_number_deduplication_join_runs_once(spark, tiny, computed):
    call_numbers_consolidate(spark, tiny)
    assert (
        sum(
            bool(re.search(r"Join \[label#\d+, record", get_query_plan(df)))
            for df in computed
        )
        == 1
    )


def test_loan_replay_materializes_only_requested_barcodes(
    spark, tmp_path, as_if_large, monkeypatch
):
    materialized_barcodes = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "barcode" in materialized_df.columns:
            materialized_barcodes.extend(
                collect_sorted_tuples(materialized_df, "barcode")
            )
        return materialized_df

    monkeypatch.setattr("reshelve.operators.joins.materialize", materialize_spy)
    copies = [
        {"id": copy_id, "barcode": f"33577{copy_id}", "deleted": False}
        for copy_id in range(20)
    ]
    write_delivery(tmp_path, copies=copies, circulations=[], accounts=[])
    checkout_live_outcomes(
        spark,
        write_export(tmp_path, "loans", {"a.csv": "banner\nCopyID\n335777\n3357799\n"}),
    )
    assert materialized_barcodes == [("335777",)]


def test_items_with_null_keys_and_duplicate_sequence_numbers_are_staged(
    spark, tmp_path, any_size
):
    columns = ["hseq", "egid", "l_call_num", "l_barcode", "l_location", "l_price"]
    holdings = [
        (1, None, None, None, None, None),
        (1, None, None, None, None, None),
        (2, 8, None, "b2", "main", "free"),
        (3, None, "A", "b3", "main", None),
        (4, 8, "", "b4", "unmapped", None),
        (5, 7, "B", "twice", "attic", "free"),
        (6, 7, "B", "twice", "attic", None),
        (7, 7, "C", "", "cellar", None),
    ]
    locations = enumerate(["main", "attic", "cellar"])
    input_dir = write_delivery(
        tmp_path,
        holdings=[dict(zip(columns, row)) for row in holdings],
        lookups=[
            {"entry_no": i, "kind": "location_map", "name": name, "shelf": name}
            for i, name in locations
        ],
        record_entries=[{"id": 7, "deleted": False}],
        record_merges=[{"lead_id": 7, "sub_id": 8}],
        call_numbers=[],
        copies=[],
    )
    staged_df = item_migration(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        staged_df, "hseq", "id", "record", "label", "call_number", "shelf"
    ) == [
        (1, 1, None, None, -1, None),
        (1, 2, None, None, -1, None),
        (2, 3, 7, None, -1, "main"),
        (3, 4, None, "A", -1, "main"),
        (4, 5, 7, "", 1, None),
    ]
    version = read_published_stage(spark, tmp_path / "out", "item_migration")
    assert collect_sorted_tuples(version.read("staged_shelves"), "name") == [
        ("attic",),
        ("main",),
    ]
    assert collect_sorted_tuples(
        version.read("staged_call_numbers"), "id", "label"
    ) == [(1, ""), (2, None)]
    assert collect_sorted_tuples(version.read("invalid_values"), "hseq") == [(2,)]


def test_call_numbers_with_null_keys_or_same_id_are_not_deduplicated(
    spark, tmp_path, any_size
):
    labels = [(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, None), (4, None), (5, None)]
    call_numbers = [
        {"id": row_id, "label": label, "record": 7, "owning_lib": 1}
        for row_id, label in labels
    ]
    input_dir = write_delivery(
        tmp_path,
        call_numbers=call_numbers,
        record_merges=[],
        record_entries=[],
        copies=[],
    )
    assert collect_sorted_tuples(
        call_numbers_consolidate(spark, input_dir, str(tmp_path / "out"))
    ) == [(2, "folded", 7, 7, 1)]
    consolidated_df = read_published_stage(
        spark, tmp_path / "out", "call_numbers_consolidate"
    ).read("call_numbers")
    assert collect_sorted_tuples(consolidated_df, "id", "label") == [
        row for row in labels if row != (2, "A")
    ]


def test_loan_status_for_duplicate_ambiguous_and_missing_barcodes(
    spark, tmp_path, any_size
):
    barcodes = [
        (1, "335771"),
        (1, "335771"),
        (2, "335772"),
        (3, "335773"),
        (4, "335773"),
        (None, "335774"),
        (5, None),
    ]
    write_delivery(
        tmp_path,
        copies=[
            {"id": copy_id, "barcode": barcode, "deleted": False}
            for copy_id, barcode in barcodes
        ],
        circulations=[
            {"id": loan_id, "target_copy": copy_id}
            for loan_id, copy_id in enumerate([2, 2, 3, None])
        ],
        accounts=[{"id": 9, "usrname": "9", "cards": [{"id": 1, "barcode": "9"}]}],
    )
    cells = [",335771", ",335771", ",335772", ",335773", ",335774", ",335779", ""]
    report = "banner\nPatronId,TransDate,DateDue,CopyID\n" + "".join(
        f"9,20240801,20240901{cell}\n" for cell in cells
    )
    outcomes_df = checkout_live_outcomes(
        spark, write_export(tmp_path, "loans", {"a.csv": report})
    )
    assert collect_sorted_tuples(outcomes_df, "rec_no", "status", "target_copy") == [
        (3, "superseded", 1),
        (4, "checked_out", 1),
        (5, "already_out", 2),
        (6, "ambiguous_item", None),
        (7, "ambiguous_item", None),
        (8, "unknown_item", None),
        (9, "unknown_item", None),
    ]


@pytest.mark.parametrize("recorded", [True, False])
def test_load_files_scan_target_only_when_manifest_entries_are_missing(
    spark, tiny, tmp_path, computed, recorded
):
    copies = [(1, 105), (1, 105), (None, 105), (2, None), (3, 7)]
    records = [(7, False, "new"), (8, False, None), (8, False, None), (9, True, None)]
    edge_case_dir = write_delivery(
        tmp_path,
        copies=[{"id": copy_id, "circ_lib": library} for copy_id, library in copies],
        circulations=[
            {"id": loan_id, "target_copy": copy_id}
            for loan_id, copy_id in [(4, 1), (4, 1), (5, 2), (6, None)]
        ],
        record_entries=[
            dict(zip(["id", "deleted", "fingerprint"], row)) for row in records
        ],
        record_merges=[{"lead_id": 7, "sub_id": sub_id} for sub_id in (8, 9, None)],
        metarecords=[{"id": 20, "fingerprint": "old"}],
    )
    input_dirs = [edge_case_dir, tiny]
    output_dir = str(tmp_path / "out")
    with crash_at_commit("metarecord_grouping", after=True), pytest.raises(
        SimulatedCrash
    ):
        target_load_files(spark, input_dirs, output_dir)
    for stage in [] if recorded else ["item_publish", "metarecord_grouping"]:
        path = Path(read_published_stage(spark, output_dir, stage).folder, MANIFEST)
        manifest = json.loads(path.read_text())
        manifest["tables"].pop("removed_copies", None)
        path.write_text(json.dumps(manifest | {"notes": {}}))

    computed.clear()
    lines_df = target_load_files(spark, input_dirs, output_dir)
    assert count_table_reads(f"{tmp_path.name}/copies", computed) == (
        0 if recorded else 2
    )
    assert count_table_reads(f"{tmp_path.name}/metarecords", computed) == (
        0 if recorded else 1
    )
    actual_df = lines_df.filter(
        "table_name = 'metarecords' OR action != 'insert' AND table_name != 'copy_locations'"
    )
    assert collect_sorted_tuples(actual_df, "table_name", "line") == [
        *[("circulations", "4")] * 2,
        *[("copies", "1")] * 2,
        ("copies", r"\N"),
        ("metarecords", "21\tnew\t7"),
        *[("record_entries", "8")] * 2,
    ]
