"""Read migration inputs: legacy exports and a snapshot of the target system."""

import logging
from collections.abc import Sequence
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.config import Site
from reshelve.operators.links import explode_children
from reshelve.operators.lookups import get_lookup_table
from reshelve.operators.screening import REASON
from reshelve.operators.shaping import conform_schema, union_all
from reshelve.schemas import COPY_LOCATIONS, EXPORT_RECORDS, PATRON_FILE, TABLES
from reshelve.sources import raw_files
from reshelve.storage import files
from reshelve.storage.workspace import PART, QUARANTINE

Folders = str | PathLike | Sequence[str | PathLike]

RAW_READERS = {
    "fines": raw_files.read_lines,
    "holdings": raw_files.read_lines,
    "loans": raw_files.read_lines,
    "location_map": raw_files.read_lines,
    "marc": raw_files.read_binary_records,
    "marcxml": raw_files.read_xml_records,
    "merges": raw_files.read_lines,
    "patrons": partial(raw_files.read_csv_records, width=len(PATRON_FILE)),
    "profile_map": raw_files.read_lines,
}
# Caps the micro-batch size per core when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 << 20
# A table with this suffix holds rows appended to the base table of the same name.
ADDED = "_added"

log = logging.getLogger(__name__)


def _exclude_quarantined(df: DataFrame) -> DataFrame:
    return df.filter(F.col(PART) != QUARANTINE).drop(PART) if PART in df.columns else df


class Delivery:
    """An input folder of Parquet tables (``<name>.parquet``) and optional raw files (``exports/<kind>/``).

    Given multiple folders, each input is read from the first folder that contains it, so jobs can be chained by listing
    a job's published version before the original delivery. Folders listed before that first match can append rows in
    ``<name>_added.parquet``, so an append-only stage does not have to rewrite the whole table.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        self.spark = spark
        folder_list = [folders] if isinstance(folders, str | PathLike) else folders
        self.folders = [str(folder).rstrip("/") for folder in folder_list]

    def _find(self, name: str) -> str | None:
        paths = (f"{folder}/{name}" for folder in self.folders)
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _table_paths(self, name: str) -> list[str]:
        """Return the path of the first matching base table, followed by the paths of its appended rows."""
        added_paths = []
        for folder in self.folders:
            if files.exists(self.spark, base_path := f"{folder}/{name}.parquet"):
                return [base_path, *reversed(added_paths)]
            if files.exists(
                self.spark, added_path := f"{folder}/{name}{ADDED}.parquet"
            ):
                added_paths.append(added_path)
        raise FileNotFoundError(f"No table {name}.parquet in {', '.join(self.folders)}")

    def has(self, name: str) -> bool:
        return self._find(f"{name}.parquet") is not None

    def has_files(self, kind: str) -> bool:
        return self._find(f"exports/{kind}") is not None

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, excluding rows quarantined by an upstream job."""
        reader = self.spark.read.schema(TABLES[name])
        return union_all(
            _exclude_quarantined(reader.parquet(path))
            for path in self._table_paths(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark ignores files over a week older than the newest one, which could drop late-arriving files.
        reader = reader.option("maxFileAge", "36500d")
        # The file source rejects a single-file path but accepts a glob that matches only that file.
        sources = [
            (
                path
                if files.is_folder(self.spark, path)
                else path.removesuffix(".parquet") + "[.]parquet"
            )
            for path in self._table_paths(name)
        ]
        return union_all(
            _exclude_quarantined(reader.parquet(source)) for source in sources
        )

    def _hidden_files(self, *kinds: str) -> list[str]:
        folders = filter(None, (self._find(f"exports/{kind}") for kind in kinds))
        return [
            name
            for folder in folders
            for name in raw_files.list_hidden_files(self.spark, folder)
        ]

    def with_skipped_files(self, rejects: DataFrame, *kinds: str) -> DataFrame:
        """Append a ``skipped_file`` reject row for each hidden raw file of the given export kinds."""
        skipped = [(name, "skipped_file") for name in self._hidden_files(*kinds)]
        return (
            union_all(
                [rejects, self.spark.createDataFrame(skipped, ["file_name", REASON])]
            )
            if skipped
            else rejects
        )

    def exports(self, *kinds: str) -> DataFrame:
        """Read the physical records of each export kind from raw files, falling back to ``export_records``."""
        for name in self._hidden_files(*kinds):
            log.warning(
                "Skipping the export file %s: a name that starts with '_' or '.' hides it from Spark",
                name,
            )
        folders = {kind: self._find(f"exports/{kind}") for kind in kinds}
        dfs = [
            conform_schema(
                RAW_READERS[kind](self.spark, folder), EXPORT_RECORDS, {"kind": kind}
            )
            for kind, folder in folders.items()
            if folder
        ]
        if fallback_kinds := [kind for kind, folder in folders.items() if not folder]:
            dfs.append(
                self.table("export_records").filter(F.col("kind").isin(fallback_kinds))
            )
        return union_all(dfs)

    def shelves(self) -> DataFrame:
        """Read the target's copy locations from their published table, falling back to ``lookups``."""
        if self.has("copy_locations"):
            return self.table("copy_locations")
        return get_lookup_table(self.table("lookups"), "copy_location").select(
            *COPY_LOCATIONS.names
        )

    def cards(self) -> DataFrame:
        """Read the target's library cards, with the owning user in ``usr``."""
        return explode_children(self.table("accounts"), "cards", "usr")

    def groups(self) -> DataFrame:
        """Read the target's metarecords without their members."""
        return self.table("metarecords").drop("sources")

    def memberships(self) -> DataFrame:
        """Read metarecord members from their published table, falling back to the arrays in ``metarecords``."""
        if self.has("metarecord_members"):
            return self.table("metarecord_members")
        sources = F.explode(F.array_distinct("sources")).alias("source")
        return (
            self.table("metarecords")
            .select(F.col("id").alias("metarecord"), sources)
            .dropna()
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's files change."""
        return ", ".join(
            files.fingerprint_path(self.spark, path) for path in self._table_paths(name)
        )

    def signature(self, site: Site) -> list[str]:
        """Return fingerprints of the inputs and site config, so a resumed run never reuses a stale stage."""
        table_fingerprints = map(self.stamp, filter(self.has, TABLES))
        export_dirs = filter(
            None, (self._find(f"exports/{kind}") for kind in RAW_READERS)
        )
        return [
            repr(site),
            *table_fingerprints,
            *(files.fingerprint_path(self.spark, folder) for folder in export_dirs),
        ]
