"""Tests for job restarts and crash recovery."""

from itertools import zip_longest
from pathlib import Path

import pytest
from pyspark import TaskContext

from reshelve import Workspace
from reshelve.cli import main
from reshelve.operators.dispatch import dispatch_once
from reshelve.operators.numbering import assign_ids
from reshelve.plans.loans import checkout_dispatch, loan_migration, rehearsal_handler
from reshelve.plans.migration import CHAINS, STAGE_NAMES, full_migration, run_migration
from tests.support import (
    SimulatedCrash,
    read_published_stage,
    crash_at_commit,
    collect_sorted_tuples,
    write_export,
)


def history(spark, output_dir, stage):
    return [
        Path(version.folder).name
        for version in Workspace(spark, str(output_dir)).history(stage)
    ]


def test_migration_resumed_after_crash_in_every_stage_matches_clean_run(
    spark, tiny, tmp_path
):
    for parallel_stages in zip_longest(*CHAINS):
        with crash_at_commit(*parallel_stages), pytest.raises(SimulatedCrash):
            full_migration(spark, tiny, str(tmp_path))
        assert all(
            history(spark, tmp_path, stage) == [] for stage in parallel_stages if stage
        )
    assert collect_sorted_tuples(
        full_migration(spark, tiny, str(tmp_path))
    ) == collect_sorted_tuples(full_migration(spark, tiny))
    assert all(history(spark, tmp_path, stage) == ["v000002"] for stage in STAGE_NAMES)

    versions = {
        stage: read_published_stage(spark, tmp_path, stage) for stage in STAGE_NAMES
    }
    [records_df] = (
        version.read("record_entries")
        for version in versions.values()
        if "record_entries" in version.tables
    )
    existing_df = spark.read.parquet(f"{tiny}/record_entries.parquet")
    new_df = versions["catalog_convert"].read("new_entries")
    assert collect_sorted_tuples(records_df, "id", "marc") == collect_sorted_tuples(
        existing_df.select("id", "marc").union(new_df.select("id", "marc"))
    )
    assert collect_sorted_tuples(
        versions["catalog_load"].read("load_log"), "n_after"
    ) == [(records_df.count(),)]

    run_migration(spark, tiny, str(tmp_path), stage="item_publish")
    assert len(history(spark, tmp_path, "merged_records_retire")) == 1
    run_migration(spark, tiny, str(tmp_path))
    rerun_stages = [
        stage for stage in STAGE_NAMES if len(history(spark, tmp_path, stage)) == 2
    ]
    assert rerun_stages == ["item_publish", "merged_records_retire"]

    run_migration(
        spark,
        tiny,
        str(tmp_path),
        stage="loan_migration",
        handler_factory=rehearsal_handler,
    )
    assert (
        read_published_stage(spark, tmp_path, "checkout_dispatch")
        .read("outcomes")
        .count()
        > 0
    )


def test_stage_requires_upstream_stages(spark, tiny, tmp_path):
    with pytest.raises(RuntimeError, match="needs stage catalog_convert"):
        run_migration(spark, tiny, str(tmp_path), stage="item_migration")


def test_raw_file_change_with_same_size_triggers_rerun(spark, tmp_path):
    input_dir = write_export(tmp_path, "loans", {"a.csv": "banner\nCopyID\n42\n"})
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert collect_sorted_tuples(
            loan_migration(spark, input_dir, output_dir), "barcode"
        ) == [("33577000000042",)]
    (tmp_path / "exports/loans/a.csv").write_text("banner\nCopyID\n43\n")
    assert collect_sorted_tuples(
        loan_migration(spark, input_dir, output_dir), "barcode"
    ) == [("33577000000043",)]
    assert len(history(spark, output_dir, "loan_migration")) == 2


def test_restarted_dispatch_sends_only_pending_requests(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def handler_factory():
        def handle(request):
            call_count.add(1)
            return 60 // request["id"]

        return handle

    def dispatch():
        return dispatch_once(
            spark.range(60),
            ["id"],
            handler_factory,
            Workspace(spark, str(tmp_path)),
            "sent",
            wave_size=25,
        )

    with crash_at_commit("sent", after=True), pytest.raises(SimulatedCrash):
        dispatch()
    assert 0 < call_count.value < 60
    for _ in range(2):
        failure, *successes = collect_sorted_tuples(dispatch())
        assert call_count.value == 60
        assert failure[:3] == (0, False, None) and failure[3].startswith(
            "ZeroDivisionError"
        )
        assert successes == [
            (request_id, True, str(60 // request_id), None)
            for request_id in range(1, 60)
        ]


def test_task_retries_produce_no_gaps_or_duplicates(spark, tmp_path, as_if_large):
    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    def connect():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("no login")
        return lambda request: request["key"]

    df = spark.range(1000).toDF("key").mapInArrow(fail_after_first_batch, "key long")
    outcomes_df = dispatch_once(
        assign_ids(df, ["key"]),
        ["id"],
        connect,
        Workspace(spark, str(tmp_path)),
        "sent",
    )
    assert collect_sorted_tuples(outcomes_df, "id", "response") == [
        (key + 1, str(key)) for key in range(1000)
    ]


def test_dispatch_rejects_different_loan_with_reused_line_number(spark, tmp_path):
    first_dir, second_dir = (
        write_export(tmp_path / item, "loans", {"a.csv": f"banner\nCopyID\n{item}\n"})
        for item in "12"
    )
    checkout_dispatch(
        spark, first_dir, str(tmp_path / "out"), handler_factory=rehearsal_handler
    )
    with pytest.raises(ValueError, match="different request"):
        checkout_dispatch(
            spark, second_dir, str(tmp_path / "out"), handler_factory=rehearsal_handler
        )


def test_dry_run_does_not_mark_requests_as_sent(spark, tiny, tmp_path):
    n_requests = checkout_dispatch(spark, tiny, str(tmp_path)).count()
    outcomes_df = checkout_dispatch(
        spark, tiny, str(tmp_path), handler_factory=lambda: lambda request: "done"
    )
    assert collect_sorted_tuples(outcomes_df, "response") == [("done",)] * n_requests


def test_cli_runs_job_or_single_stage(spark, tiny, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("reshelve.cli.build_session", lambda master: spark)
    path_args = ["--data", tiny, "--out", str(tmp_path)]
    main(["shelf_valuation", *path_args, "--run-date", "2999-01-01"])
    assert "n_protected" in capsys.readouterr().out
    assert set(
        collect_sorted_tuples(
            read_published_stage(spark, tmp_path, "shelf_valuation_result").read(
                "result"
            ),
            "n_protected",
        )
    ) == {(0,)}

    (tmp_path / "site.toml").write_text('barcode_prefix = "8"\nbarcode_width = 12')
    stage_args = [
        "full_migration",
        *path_args,
        "--stage",
        "loan_migration",
        "--site",
        str(tmp_path / "site.toml"),
    ]
    with pytest.raises(RuntimeError, match="needs stage catalog_convert"):
        main([*stage_args, "--handler", "reshelve.plans.loans:rehearsal_handler"])
    main([*stage_args, "--barcode-prefix", "9"])
    requests_df = read_published_stage(spark, tmp_path, "loan_migration").read(
        "requests"
    )
    assert requests_df.filter("barcode LIKE '9%'").count() == requests_df.count() > 0
    assert requests_df.filter("length(barcode) = 13").count() > requests_df.count() / 2
    assert (
        read_published_stage(spark, tmp_path, "catalog_convert")
        is read_published_stage(spark, tmp_path, "checkout_dispatch")
        is None
    )
