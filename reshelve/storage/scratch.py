"""Intermediate tables, written to shared storage so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reshelve.storage.files import resolve_hadoop_path

_FOLDER_LOCK = threading.Lock()
_CREATED_TABLES: ContextVar[list[str]] = ContextVar("tables_made")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back on a temporary folder."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reshelve-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. An application's paths share one parent, so they can be cleaned up together."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark).rstrip('/')}/reshelve-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics. The table is
    deleted when the enclosing ``temporary_tables`` block exits, or on application exit if there is no such block.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(
        path, mode="errorifexists", partitionBy=partition_by, compression=compression
    )
    if (created_paths := _CREATED_TABLES.get(None)) is None:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        created_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete only the tables that ``materialize`` created inside the block.

    Yields a function that materializes a DataFrame in the outer scope, so the result outlives the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    created_paths: list[str] = []
    token = _CREATED_TABLES.set(created_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _CREATED_TABLES.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
