"""Tests for publishing outputs atomically and materializing intermediate tables in shared storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reshelve import Site, Workspace
from reshelve.sources.delivery import ADDED, Delivery
from reshelve.storage.scratch import materialize, get_scratch_root, temporary_tables
from tests.support import read_published_stage, collect_sorted_tuples, write_delivery


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with workspace.publish("stage") as out:
        out.write("first", spark.range(1))
    with pytest.raises(Exception, match="disk full"), workspace.publish("stage") as out:
        out.write("first", spark.range(2))
        out.write(
            "second",
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("id")),
        )
    assert read_published_stage(spark, tmp_path, "stage").read("first").count() == 1

    with workspace.publish("stage") as out:
        out.write("first", spark.range(3))
    assert [
        version.read("first").count() for version in workspace.history("stage")
    ] == [3, 1]


def test_stage_is_reused_only_when_input_signature_matches(spark, tmp_path):
    built_signatures = []
    for signature in (["a"], ["a"], ["b"]):
        Workspace(spark, str(tmp_path)).once(
            "stage", signature, lambda out: built_signatures.append(out.basis)
        )
    assert built_signatures == [["a"], ["b"]]


def test_split_writes_each_row_to_exactly_one_partition(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id int")
    with Workspace(spark, str(tmp_path)).publish("stage") as out:
        out.split(
            "rows", df, one=F.col("id") < 2, two=F.col("id") < 3, none=F.lit(False)
        )
    version = read_published_stage(spark, tmp_path, "stage")
    partitions = [
        collect_sorted_tuples(version.read("rows", name))
        for name in ("one", "two", "none", "quarantine")
    ]
    assert partitions == [[(1,)], [(2,)], [], [(3,), (None,)]]
    assert collect_sorted_tuples(version.read("rows")) == collect_sorted_tuples(df)


def test_increments_are_unioned_up_to_first_full_snapshot(spark, tmp_path):
    def publish_increment(sub_id):
        with Workspace(spark, str(tmp_path / "out")).publish("stage") as out:
            out.write(
                f"record_merges{ADDED}",
                spark.createDataFrame([(1, sub_id)], "lead_id long, sub_id long"),
            )
        return out.folder

    snapshot_dir = write_delivery(tmp_path, record_merges=[{"lead_id": 1, "sub_id": 2}])
    delivery = Delivery(
        spark,
        [
            publish_increment(4),
            publish_increment(3),
            snapshot_dir,
            publish_increment(5),
        ],
    )
    assert collect_sorted_tuples(delivery.table("record_merges"), "sub_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert delivery.signature(Site()) != Delivery(
        spark, delivery.folders[1:]
    ).signature(Site())

    writer = delivery.stream("record_merges").writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "streamed"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "streamed")), "sub_id"
    ) == [(2,), (3,), (4,)]
    with pytest.raises(FileNotFoundError):
        Delivery(spark, delivery.folders[:2]).table("record_merges")


def test_scope_exit_removes_only_its_own_temporary_tables(spark, tmp_path):
    with temporary_tables(spark):
        outer_dir = get_input_folder(materialize(spark.range(1)))
        with Workspace(spark, str(tmp_path)).publish("stage") as out:
            inner_df = out.start(lambda: materialize(spark.range(2))).result()
            out.write("rows", inner_df)
        assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert outer_dir.exists() and not get_input_folder(inner_df).exists()
    assert not outer_dir.exists() and out.read("rows").count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_spark)
