"""Job tests on small datasets with hand-computed expected results. All personal data and report lines are synthetic."""

import hashlib
from decimal import Decimal

import pytest

from reshelve.cli import JOBS
from tests.support import collect_sorted_tuples, write_delivery


def table(names, *rows):
    return [dict(zip(names.split(), row)) for row in rows]


def holdings(names, *rows):
    return [{"hseq": hseq} | row for hseq, row in enumerate(table(names, *rows), 1)]


def lookups(*rows):
    return [
        {"entry_no": entry_no} | row
        for entry_no, row in enumerate(table("kind name mapped_to shelf", *rows), 1)
    ]


def report(kind, file_name, *lines):
    return table(
        "kind file_name rec_no line",
        *((kind, file_name, *record) for record in enumerate(["banner", *lines], 1))
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_tuples(
        JOBS[job_name](spark, write_delivery(tmp_path, **tables))
    )


def test_merge_map_check_assigns_first_matching_status(run):
    expected = [
        (1, 2, 2, "ok"),
        (1, 4, 1, "conflict"),
        (2, 3, 1, "chained"),
        (5, 4, 1, "conflict"),
        (6, 6, 1, "self"),
    ]
    expected += [
        (8, 7, 1, "dead_lead"),
        (99, 9, 1, "unknown"),
        (None, 2, 1, "incomplete"),
    ]
    merges = table("lead_id sub_id", *(row[:2] for row in expected), (1, 2))
    records = table(
        "id deleted", *((record_id, record_id == 8) for record_id in range(1, 10))
    )
    assert (
        run("merge_map_check", record_merges=merges, record_entries=records) == expected
    )


def test_loan_precheck_marks_only_latest_valid_loan_per_item_ready(run):
    lines = [
        "7,1,2024-02-01,2024-03-01",
        "A1,1,1/1/2024,1/9/2024",
        "07,1,2024-05-01,2024-06-01",
        "7,2,,",
    ]
    lines += ["7,1,2024-07-01,2024-06-30"]
    actual = run(
        "loan_precheck",
        export_records=report(
            "loans", "a", "PatronId,CopyID,TransDate,DateDue", *lines
        ),
        holdings=holdings(
            "l_barcode", ["33577000000001"], ["33577000000002"], ["33577000000002"]
        ),
        patrons=table("row_no patron_id", (1, 7)),
        accounts=table("id usrname cards", (1, "old", [{"id": 1, "barcode": "A1"}])),
    )
    expected = [
        (1, "ready"),
        (1, "superseded"),
        (1, "unknown_patron"),
        (None, "unknown_item"),
        (1, "bad_dates"),
    ]
    assert [row[2:] for row in actual] == expected


def test_metarecord_rollup_counts_active_copies_of_active_records_at_other_libraries(
    run,
):
    copies = [
        (1, 101, False),
        (2, 101, False),
        (3, 102, False),
        (4, 105, False),
        (5, 103, True),
        (6, None, False),
    ]
    actual = run(
        "metarecord_holdings_rollup",
        metarecords=table("id sources", (1, [1, 1, 2, 99]), (2, None)),
        record_entries=table("id deleted", (1, False), (2, True)),
        call_numbers=table("id record", (10, 1)),
        copies=table(
            "id circ_lib deleted call_number", *((*copy, 10) for copy in copies)
        ),
        holdings=holdings("egid", [1], [1], [2]),
    )
    assert actual == [(1, 1, 3, 2, 2), (2, 0, 0, 0, 0)]


def test_review_sample_is_stratified_by_shelf_and_ranked_by_hash(run):
    actual = run(
        "review_sample",
        holdings=holdings("l_location", *[["attic"]] * 30, ["nowhere"]),
        lookups=lookups(("location_map", "Attic", "kit", "Loft")),
    )
    sampled_hseqs = sorted(
        range(1, 31), key=lambda hseq: hashlib.sha256(str(hseq).encode()).hexdigest()
    )[:25]
    expected = sorted(
        (hseq, "Loft", rank, 30) for rank, hseq in enumerate(sampled_hseqs, 1)
    ) + [(31, None, 1, 1)]
    assert [row[:4] for row in actual] == expected


def test_location_consolidate_sums_counts_of_merged_locations(run):
    locations = holdings(
        "l_location",
        ["First Readers Sun Label "],
        ["first readers"],
        ["First Readers"],
        [None],
    )
    assert run("location_consolidate", holdings=locations) == [
        ("FIRST READERS", "FIRST READERS", 2, 3),
        ("FIRST READERS SUN LABEL", "FIRST READERS", 1, 3),
    ]


def test_fine_balances_rounds_amounts_before_summing(run):
    actual = run(
        "fine_balances",
        export_records=report(
            "fines",
            "a",
            "CopyID,OutstandingFine",
            "1,1.005",
            "0 1,p$2.005",
            "1,-1",
            "1,n/a",
            "0,",
        ),
        holdings=holdings("l_barcode", ["33577000000001"]),
    )
    assert actual == [
        ("0", 1, 1, Decimal("0.00"), None),
        ("33577000000001", 4, 1, Decimal("2.02"), 1),
    ]


def test_duplicate_barcode_counts_excludes_rejected_holdings(run):
    rows = [
        ("a", None, 1),
        (" a", "Attic", 1),
        ("a", None, None),
        ("A",),
        ("b",),
        ("b", "Staff only"),
        ("",),
        ("",),
    ]
    assert run(
        "duplicate_barcode_counts",
        holdings=holdings("l_barcode l_location egid", *rows),
    ) == [("a", 3, 1, 1)]


def test_duplicate_barcode_triage_deduplicates_before_relabelling(run):
    rows = [("x", "A"), ("x", "A "), ("x", "B"), ("y", None), ("y", None), ("z", "A")]
    actual = run(
        "duplicate_barcode_triage", holdings=holdings("l_barcode l_call_num", *rows)
    )
    assert [action for *_, action in actual] == [
        "relabel",
        "drop",
        "relabel",
        "keep",
        "drop",
    ]


def test_patron_fine_totals_marks_missing_ids_unattributed_and_skips_repeated_headers(
    run,
):
    header = "PatronId,OutstandingFine"
    report_with_patrons = report(
        "fines", "a", header, "7,1", header, "8,2", "9,3", " ,4"
    )
    actual = run(
        "patron_fine_totals",
        export_records=report_with_patrons
        + report("fines", "b", "OutstandingFine", "5"),
        patrons=table("row_no patron_id", (1, 7), (2, 8)),
        accounts=table("id usrname", (1, "8")),
    )
    assert actual == [
        ("", 2, 0, 9, "unattributed"),
        ("7", 1, 0, 1, "loaded"),
        ("8", 1, 0, 2, "taken"),
        ("9", 1, 0, 3, "unknown"),
    ]
