"""Streaming sink that publishes only each micro-batch's changes, atomically across tables and exactly once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.operators.shaping import union_all
from reshelve.storage.workspace import PART, Draft, Version, Workspace
from reshelve.streaming.index import read_by_keys, write_indexed

BATCH_NO = "batch_no"
# Number of versions at the same level (covering equally many batches) that are compacted into one.
COMPACTION_FAN_IN = 8


def _read_versions(versions: Sequence[Version], name: str, *parts: str) -> DataFrame:
    return versions[-1].read_folders(
        name,
        [path for version in versions for path in version.table_paths(name, *parts)],
    )


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key for an upserted table, or all rows for an append-only table."""
    if BATCH_NO not in df.columns:
        return df
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*df.columns), BATCH_NO).alias("row"))
        .select("row.*")
    )


def _compact_versions(versions: Sequence[Version], out: Draft) -> None:
    """Compact the given versions into one, dropping superseded rows from upserted tables."""
    for name, layout in versions[-1].tables.items():
        df = _read_versions(versions, name)
        if layout["parts"]:
            *first_parts, last_part = layout["parts"]
            labelled = union_all(
                _read_versions(versions, name, part).withColumn(PART, F.lit(part))
                for part in layout["parts"]
            )
            out.split(
                name,
                labelled,
                **{part: F.col(PART) == part for part in first_parts},
                otherwise=last_part,
            )
        elif keys := layout.get("keys"):
            write_indexed(out, name, _latest(df, keys), keys, df.count())
        else:
            out.write(name, df)


class Journal:
    """A stream's output, stored as versions of one stage alongside the Spark checkpoint.

    Each micro-batch adds a version, and tiered compaction merges each full level into one version of the next. A
    million batches thus need under 50 versions, with each row rewritten at most six times. The latest manifest lists
    the active versions.

    If a run stops after a batch is published but before Spark commits it, Spark replays the batch and the journal
    skips it. If it stops earlier, the batch's files never become visible to readers.
    """

    def __init__(self, workspace: Workspace, stage: str):
        self.workspace = workspace
        self.stage = stage
        self.versions: list[Version] = []
        if latest := workspace.latest(stage):
            self.versions = [
                *(workspace.version(stage, name) for name in latest.notes["follows"]),
                latest,
            ]

    def is_empty(self) -> bool:
        return not self.versions

    def note(self, name: str, default: int) -> int:
        """Return a value from the latest version's ``notes``, or ``default`` if the journal is empty."""
        return self.versions[-1].notes[name] if self.versions else default

    def read(self, name: str, *parts: str) -> DataFrame:
        """Read all published rows of a table, or of its named parts."""
        return _read_versions(self.versions, name, *parts)

    def append(self, out: Draft, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows that later batches can look up by key. Bucketing is deferred until compaction."""
        write_indexed(out, name, df, keys, size=0)

    def earlier(self, name: str, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Return current rows for the keys in ``keys_df``, with the columns of ``like``. Reads only their buckets."""
        if self.is_empty():
            return like.limit(0)
        keys = self.versions[-1].tables[name]["keys"]
        return _latest(read_by_keys(self.versions, name, keys_df), keys).select(
            *like.columns
        )

    def upsert(self, out: Draft, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key. Use ``current`` to read the merged result."""
        batch_no = sum(version.notes["batches"] for version in self.versions)
        self.append(
            out, name, df.withColumn(BATCH_NO, F.lit(batch_no).cast("long")), keys
        )

    def current(self, name: str) -> DataFrame:
        """Return the latest upserted row for each key."""
        df = self.read(name)
        keys = self.versions[-1].tables[name]["keys"]
        return (df if len(self.versions) == 1 else _latest(df, keys)).drop(BATCH_NO)

    def _publish(
        self,
        basis: Sequence[str],
        write: Callable[[Draft], None],
        prior_versions: list[Version],
        notes: dict,
    ) -> None:
        with self.workspace.publish(self.stage, basis) as out:
            out.notes = notes | {
                "follows": [version.name for version in prior_versions]
            }
            write(out)
        self.versions = [*prior_versions, out]

    def add(self, basis: Sequence[str], write: Callable[[Draft], None]) -> None:
        """Publish one batch, then run any compactions that are due."""
        self._publish(basis, write, self.versions, {"batches": 1})
        while True:
            latest_notes = self.versions[-1].notes
            same_level = [
                version
                for version in self.versions
                if version.notes.get("level") == latest_notes.get("level")
            ]
            if len(same_level) < COMPACTION_FAN_IN:
                return
            notes = {
                "level": latest_notes.get("level", 0) + 1,
                "batches": sum(version.notes["batches"] for version in same_level),
            }
            other_versions = [
                version for version in self.versions if version not in same_level
            ]
            self._publish(
                basis,
                partial(_compact_versions, same_level),
                other_versions,
                latest_notes | notes,
            )

    def follow(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Draft], None],
        every: str | None,
    ) -> None:
        """Process data that arrived since the last run, calling ``process_batch`` to write each batch's changes.

        With a trigger interval such as ``every="1 minute"``, keep polling for new files until the query is stopped.
        """

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            basis = [f"batch {batch_id}"]
            if self.versions and self.versions[-1].basis == basis:
                # Consume the replayed batch: Spark commits a batch's state only once it has been fully read.
                batch.write.format("noop").mode("append").save()
                return
            self.add(basis, partial(process_batch, batch))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self.workspace.folder}/{self.stage}/checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.is_empty():
            # No data has arrived yet. Publish an empty batch so readers get empty tables rather than missing ones.
            publish_batch(self.workspace.spark.createDataFrame([], stream.schema), -1)
