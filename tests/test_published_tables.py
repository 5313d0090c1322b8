"""Test that jobs publish consistent target tables and complete side outputs, and are idempotent."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from reshelve import Delivery, Site
from reshelve.cli import JOBS
from reshelve.functions.marc import subfield_values
from reshelve.schemas import COPIES, HOLDINGS, RECORD_ENTRIES, RECORD_MERGES
from reshelve.sources.copy_text import read_copy_text
from reshelve.sources.marcxml import parse_records, read_marcxml
from reshelve.sources.raw_files import read_lines
from tests.support import (
    build_binary_record,
    read_published_stage,
    read_output_text,
    collect_sorted_tuples,
    write_delivery,
    write_export,
)


@pytest.fixture
def run(spark, tiny, tmp_path):
    """Provide a function that runs a job on the smallest sample and returns its result and published version."""

    def run_job(name, **options):
        result_df = JOBS[name](spark, tiny, str(tmp_path), **options)
        return result_df, read_published_stage(spark, tmp_path, name)

    return run_job


@pytest.fixture
def given(spark, tiny):
    return Delivery(spark, tiny)


def load_copy_text_rows(spark, path, schema):
    return collect_sorted_tuples(
        read_copy_text(read_lines(spark, path), schema), *schema.names
    )


@pytest.mark.parametrize(
    "name, change",
    [
        ("call_numbers_consolidate", "true"),
        ("copies_upsert", "action != 'same'"),
        ("holding_barcodes_rewrite", "old_value != new_value"),
        ("library_purge", "true"),
        ("local_fields_strip", "n_removed > 0"),
        ("merge_chains_resolve", "hops IS DISTINCT FROM 1"),
        ("merged_records_retire", "changed"),
        ("metarecord_grouping", "true"),
        ("metarecord_master_repair", "action != 'keep'"),
        ("records_clean", "status != 'ok'"),
        ("shelves_insert_missing", "is_new"),
    ],
)
def test_job_is_idempotent(spark, tiny, run, name, change):
    first_run_df, version = run(name)
    assert first_run_df.filter(change).count() > 0
    assert JOBS[name](spark, [version.folder, tiny]).filter(change).count() == 0


def test_item_publish_modifies_only_the_migrating_library(run, given):
    _, version = run("item_publish")
    copies_df = version.read("copies")
    is_other_library = "circ_lib IS DISTINCT FROM 105"
    assert copies_df.schema.simpleString() == COPIES.simpleString()
    assert collect_sorted_tuples(
        copies_df.filter(is_other_library)
    ) == collect_sorted_tuples(given.table("copies").filter(is_other_library))
    assert set(
        collect_sorted_tuples(
            copies_df.filter("circ_lib = 105"), "status", "circulate", "deleted"
        )
    ) == {(0, True, False)}


def test_staging_accounts_for_every_holding(run, given):
    staged_df, version = run("item_migration")
    assert collect_sorted_tuples(
        version.read("screened"), "hseq"
    ) == collect_sorted_tuples(given.table("holdings"), "hseq")
    assert collect_sorted_tuples(
        version.read("screened", "kept"), "hseq"
    ) == collect_sorted_tuples(staged_df, "hseq")
    reasons = {
        partition: set(
            collect_sorted_tuples(version.read("screened", partition), "reason")
        )
        for partition in ("duplicates", "quarantine")
    }
    assert reasons == {
        "duplicates": {("duplicate",)},
        "quarantine": {("blank_barcode",), ("refused_location",)},
    }
    assert (
        version.read("invalid_values").count() > 0
        and version.read("repeated_map_keys").count() > 0
    )


def test_copy_ids_are_contiguous_and_skip_ids_of_orphaned_loans(spark, tiny, tmp_path):
    holdings = [{"hseq": hseq} for hseq in (1, 3, 5, 2**62)]
    input_dirs = [
        write_delivery(
            tmp_path,
            holdings=holdings,
            copies=[],
            circulations=[{"id": 1, "target_copy": 99}],
        ),
        tiny,
    ]
    assert collect_sorted_tuples(
        JOBS["item_migration"](spark, input_dirs), "hseq", "id"
    ) == [(1, 100), (3, 101), (5, 102), (2**62, 103)]


def test_upsert_preserves_ids_and_leaves_one_active_copy_per_barcode(run, given):
    changes_df, version = run("copies_upsert")
    copies_df = version.read("copies")
    assert set(collect_sorted_tuples(copies_df, "id")) >= set(
        collect_sorted_tuples(given.table("copies"), "id")
    )
    active_df = copies_df.filter(
        "circ_lib = 105 AND NOT deleted AND barcode IS NOT NULL"
    )
    compare_cols = ("barcode", "price", "circ_modifier")
    assert collect_sorted_tuples(active_df, *compare_cols) == collect_sorted_tuples(
        changes_df.filter("action != 'retire'"), *compare_cols
    )

    inserted_df = changes_df.filter("action = 'insert'").select("barcode")
    call_numbers_df = version.read("call_numbers").withColumnRenamed(
        "id", "call_number"
    )
    linked_df = active_df.join(inserted_df, "barcode").join(
        call_numbers_df, "call_number"
    )
    staged_df = (
        JOBS["item_migration"](given.spark, given.folders)
        .join(inserted_df, "barcode")
        .filter("call_number != -1")
    )
    assert (
        collect_sorted_tuples(linked_df, "barcode", "label", "record")
        == collect_sorted_tuples(staged_df, "barcode", "label", "record")
        != []
    )


def test_conversion_outputs_are_consistent(spark, run):
    result_df, version = run("catalog_convert")
    valid_df = result_df.filter("status = 'ok'")
    xml_ids_df = read_marcxml(spark, version.path("records_xml")).select(
        F.explode(subfield_values("903")).alias("id")
    )
    for output_df in (
        xml_ids_df.selectExpr("bigint(id)"),
        *map(version.read, ("id_map", "fingerprints", "new_entries")),
    ):
        assert collect_sorted_tuples(output_df, "id") == collect_sorted_tuples(
            valid_df, "id"
        )
    assert collect_sorted_tuples(
        version.read("incoming_records", "load_set"), "rec_no"
    ) == collect_sorted_tuples(valid_df.filter("lead_id IS NULL"), "id")
    merges = collect_sorted_tuples(valid_df.dropna(subset="lead_id"), "lead_id", "id")
    assert (
        load_copy_text_rows(spark, version.path("merge_map_text"), RECORD_MERGES)
        == merges
        != []
    )
    entries_df = parse_records(version.read("new_entries"), "marc")
    stripped_df = entries_df.filter(
        "size(datafields) = n_fields AND NOT array_contains(datafields.tag, '852')"
    )
    assert stripped_df.count() == valid_df.count()


def test_catalog_load_writes_matching_copy_text_and_logs_row_counts(spark, run, given):
    _, version = run("catalog_load")
    existing_rows = collect_sorted_tuples(given.table("record_entries"))
    new_rows = load_copy_text_rows(
        spark, version.path("new_entries_text"), RECORD_ENTRIES
    )
    assert (
        collect_sorted_tuples(version.read("record_entries"))
        == existing_rows + new_rows
    )
    counts = collect_sorted_tuples(
        version.read("load_log"), "n_before", "n_loaded", "n_after"
    )
    assert counts == [
        (len(existing_rows), len(new_rows), len(existing_rows + new_rows))
    ]


def test_exported_catalog_records_include_their_id(spark, run):
    result_df, version = run("catalog_fingerprint_export")
    xml_ids_df = read_marcxml(spark, version.path("records_xml")).select(
        F.explode(subfield_values("901", "c")).alias("id")
    )
    assert collect_sorted_tuples(
        xml_ids_df.selectExpr("bigint(id)")
    ) == collect_sorted_tuples(result_df.filter("status != 'bad_xml'"), "id")
    assert (
        version.read("fingerprints", "exceptions").count()
        == result_df.filter("status != 'ok'").count()
    )


def test_extracted_holdings_round_trip_through_copy_text(spark, run):
    result_df, version = run("holdings_extract")
    assert load_copy_text_rows(
        spark, version.path("holdings_text"), HOLDINGS
    ) == collect_sorted_tuples(result_df, *HOLDINGS.names)


def test_fingerprint_pool_is_sorted_across_files(run, as_if_large):
    result_df, version = run("fingerprint_pool_sort")
    ids = [
        int(line.split("\t")[1])
        for line in read_output_text(version.path("pool_text")).splitlines()
    ]
    assert list(enumerate(ids, 1)) == collect_sorted_tuples(result_df, "position", "id")


def test_site_config_propagates_to_every_stage(spark, run, tmp_path):
    site = Site(
        library=7, barcode_prefix="42", first_record_id=900, run_date=date(1990, 1, 1)
    )
    copies_df, _ = run("full_migration", site=site)
    assert all(
        barcode.startswith("42")
        for (barcode,) in collect_sorted_tuples(copies_df, "barcode")
    )
    assert collect_sorted_tuples(
        read_published_stage(spark, tmp_path, "catalog_convert").read("id_map"), "id"
    )[0] == (900,)
    loaded_df = (
        read_published_stage(spark, tmp_path, "item_publish")
        .read("copies")
        .filter("circ_lib = 7")
    )
    assert loaded_df.count() == copies_df.count()
    assert (
        loaded_df.filter("year(create_date) > 1990 AND age_protect IS NULL").count()
        == 0
    )


def test_overlapping_sequence_numbers_across_files_get_unique_copy_ids(
    spark, tiny, tmp_path
):
    def build_export(*holdings):
        return "\n\n\n" + "".join(
            f"1\t{hseq}\t\tQ\t{barcode}\t\t\n" for hseq, barcode in holdings
        )

    files = {
        "a.tsv": build_export((1, "a"), (2, "b")),
        "b.tsv": build_export((1, "c"), (r"\N", "d")),
    }
    raw_dir = write_export(tmp_path, "holdings", files)
    JOBS["delivery_import"](spark, raw_dir, f"{raw_dir}/out")
    import_version = read_published_stage(spark, f"{raw_dir}/out", "delivery_import")
    assert [
        file_hseq
        for _, file_hseq in collect_sorted_tuples(
            import_version.read("holdings"), "hseq", "file_hseq"
        )
    ] == [1, 2, 1, None]
    JOBS["item_publish"](spark, [import_version.folder, tiny], f"{raw_dir}/out")
    copies_df = (
        read_published_stage(spark, f"{raw_dir}/out", "item_publish")
        .read("copies")
        .filter("circ_lib = 105 AND id IS NOT NULL")
    )
    assert list(
        dict(collect_sorted_tuples(copies_df, "id", "barcode")).values()
    ) == list("abcd")
