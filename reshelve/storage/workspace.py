"""Versioned job outputs with atomic multi-table commits.

Each stage writes to a new version folder, such as ``<out_dir>/<stage>/v000001``, and commits by writing a small
manifest last. Readers use the highest version that has a manifest. Nothing is overwritten or deleted, so an interrupted
run leaves the input and the previous version intact, and a restart cannot duplicate rows.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.storage import files
from reshelve.storage.scratch import new_scratch_path, temporary_tables

MANIFEST = "_manifest.json"
# The partition column of a partitioned table, and the partition that downstream jobs exclude from their input.
PART = "part"
QUARANTINE = "quarantine"
CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")
log = logging.getLogger(__name__)


class Version:
    """The outputs of one run of a stage. ``basis`` identifies its inputs and ``notes`` holds additional metadata."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        basis: Sequence[str],
        tables: dict[str, dict],
        notes: dict | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.basis = list(basis)
        self.tables = tables
        self.notes = notes or {}

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return (
            f"{self.folder}/{name}.parquet"
            if name in self.tables
            else f"{self.folder}/{name}"
        )

    def table_paths(self, name: str, *parts: str) -> list[str]:
        """Return a table's paths, optionally limited to the given partitions of a table written with ``split``."""
        path = self.path(name)
        return [
            f"{path}/{PART}={part}" for part in parts or self.tables[name]["parts"]
        ] or [path]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str, *parts: str) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self.read_folders(name, self.table_paths(name, *parts))

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read folders from this or other versions using the named table's schema."""
        return self.spark.read.schema(self.schema(name)).parquet(
            *folders, recursiveFileLookup=True
        )


class Draft(Version):
    """An uncommitted version. Writes run concurrently; reading an output blocks only on that output's write."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        basis: Sequence[str],
        pool: ThreadPoolExecutor,
    ):
        super().__init__(spark, folder, basis, {})
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def path(self, name: str) -> str:
        if name in self._writes:
            self._writes[name].result()
        return super().path(name)

    def start(self, action: Callable[[], Result]) -> "Future[Result]":
        """Run Spark actions concurrently with the writes, in the caller's job group."""
        return self._pool.submit(
            copy_context().run, inheritable_thread_target(self.spark)(action)
        )

    def export(self, name: str, writer: Callable[[str], None]) -> None:
        """Write an output in any format by calling ``writer`` with the destination path."""
        path = self.path(name)
        self._writes[name] = self.start(lambda: writer(path))

    def write(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table."""
        self.tables[name] = {"schema": df.schema.jsonValue(), "parts": []}
        self.export(name, df.write.parquet)

    def split(
        self, name: str, df: DataFrame, *, otherwise: str = QUARANTINE, **parts: Column
    ) -> None:
        """In one pass, write each row to the first partition whose condition matches, defaulting to ``otherwise``."""
        partition_names = [*parts, otherwise]
        partition_expr = F.coalesce(
            *(F.when(condition, part) for part, condition in parts.items()),
            F.lit(otherwise),
        )

        def write_partitions(path: str) -> None:
            df.withColumn(PART, partition_expr).write.partitionBy(PART).parquet(path)
            for part in partition_names:
                files.make_folder(self.spark, f"{path}/{PART}={part}")

        self.tables[name] = {"schema": df.schema.jsonValue(), "parts": partition_names}
        self.export(name, write_partitions)

    def commit(self) -> None:
        """Wait for all writes, then publish them atomically by writing the manifest."""
        for future in self._writes.values():
            future.result()
        manifest = json.dumps(
            {"basis": self.basis, "tables": self.tables, "notes": self.notes}
        )
        files.write_text_atomically(self.spark, f"{self.folder}/{MANIFEST}", manifest)
        log.info("Published %s: %s", self.folder, ", ".join(self._writes))


class Workspace:
    """The versioned stages under one output folder. Only one run may write to it at a time.

    If ``out_dir`` is omitted, outputs are written to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "output")
        )
        self._last_numbers: dict[str, int] = {}

    def _version_names(self, stage: str) -> list[str]:
        names = files.list_folder(self.spark, f"{self.folder}/{stage}")
        return sorted(
            (name for name in names if re.fullmatch(r"v\d+", name)),
            key=lambda name: int(name[1:]),
        )

    def _new_version_folder(self, stage: str) -> str:
        """Create the next version folder. Versions are listed only once, because a stream adds one per micro-batch."""
        last = self._last_numbers.get(stage) or max(
            (int(name[1:]) for name in self._version_names(stage)), default=0
        )
        for number in count(last + 1):
            if not files.exists(
                self.spark, folder := f"{self.folder}/{stage}/v{number:06d}"
            ):
                files.make_folder(self.spark, folder)
                self._last_numbers[stage] = number
                return folder

    def version(self, stage: str, name: str) -> Version | None:
        """Return the named version of a stage, or None if it has not been published."""
        folder = f"{self.folder}/{stage}/{name}"
        if not files.exists(self.spark, f"{folder}/{MANIFEST}"):
            return None
        return Version(
            self.spark,
            folder,
            **json.loads(files.read_text(self.spark, f"{folder}/{MANIFEST}")),
        )

    def history(self, stage: str) -> Iterator[Version]:
        """Iterate over the published versions of a stage, newest first."""
        return filter(
            None,
            (
                self.version(stage, name)
                for name in reversed(self._version_names(stage))
            ),
        )

    def latest(self, stage: str) -> Version | None:
        """Return the latest published version of a stage, or None if there is none."""
        return next(self.history(stage), None)

    @contextmanager
    def publish(self, stage: str, basis: Sequence[str] = ()) -> Iterator[Draft]:
        """Yield a draft of the stage's next version, which supersedes the current one only if every write succeeds.

        Intermediate tables created inside the block are deleted on exit, so read results from the published version.
        """
        with temporary_tables(self.spark), ThreadPoolExecutor(
            CONCURRENT_ACTIONS
        ) as pool:
            draft = Draft(self.spark, self._new_version_folder(stage), basis, pool)
            yield draft
            draft.commit()

    def finished(self, stage: str, basis: Sequence[str]) -> Version | None:
        """Return the latest version of a stage if its inputs match ``basis``, otherwise None."""
        version = self.latest(stage)
        return version if version and version.basis == list(basis) else None

    def once(
        self, stage: str, basis: Sequence[str], build: Callable[[Draft], None]
    ) -> Version:
        """Reuse the stage's latest version if its inputs match ``basis``, otherwise build and publish a new one."""
        if version := self.finished(stage, basis):
            log.info("Reusing %s", version.folder)
            return version
        with self.publish(stage, basis) as draft:
            build(draft)
        return draft
