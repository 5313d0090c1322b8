"""Tables bucketed by key, so that a micro-batch lookup reads only the buckets containing its keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.joins import filter_by_keys
from reshelve.storage import files
from reshelve.storage.workspace import Draft, Version

# The bucket count is the smallest power of two that keeps the average bucket below this many rows.
ROWS_PER_BUCKET = 200_000


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")


def write_indexed(
    out: Draft, name: str, df: DataFrame, keys: Sequence[str], size: int | None = None
) -> None:
    """Write a hash-bucketed table for ``read_by_keys``. Triggers a row count unless ``size`` is given."""
    buckets = (
        1 << ((df.count() if size is None else size) // ROWS_PER_BUCKET).bit_length()
    )
    out.tables[name] = {
        "schema": df.schema.jsonValue(),
        "parts": [],
        "keys": list(keys),
        "buckets": buckets,
    }
    bucketed = df.select("*", _bucket(keys, buckets))
    out.export(
        name,
        (bucketed.repartition("bucket") if buckets > 1 else bucketed)
        .write.partitionBy("bucket")
        .parquet,
    )


def read_matching_buckets(
    versions: Sequence[Version], name: str, keys_df: DataFrame
) -> DataFrame:
    """Read the buckets that the keys in ``keys_df`` hash to, across versions. Collects only the distinct bucket ids."""
    max_buckets = max(version.tables[name]["buckets"] for version in versions)
    bucket_ids_df = keys_df.select(
        _bucket(versions[-1].tables[name]["keys"], max_buckets)
    ).distinct()
    bucket_ids = (
        [row.bucket for row in bucket_ids_df.collect()] if max_buckets > 1 else [0]
    )
    paths = {
        f"{version.path(name)}/bucket={bucket_id % version.tables[name]['buckets']}"
        for version in versions
        for bucket_id in bucket_ids
    }
    existing_paths = [
        path for path in sorted(paths) if files.exists(keys_df.sparkSession, path)
    ]
    return versions[-1].read_folders(name, existing_paths)


def read_by_keys(
    versions: Sequence[Version], name: str, keys_df: DataFrame
) -> DataFrame:
    """Read the rows of an indexed table whose key occurs in ``keys_df``, across versions."""
    return filter_by_keys(
        read_matching_buckets(versions, name, keys_df),
        keys_df,
        versions[-1].tables[name]["keys"],
    )
