"""Compute document frequencies of shingles or min-hashes without shuffling one row per hash.

Texts are processed in chunks of a few megabytes. Each chunk pre-aggregates its shingles and emits one row of arrays per
hash bucket. Each bucket merges these partial counts and returns the totals to the chunks that requested them. However
frequent a shingle is, it is sent only once per chunk.

Columns: ``lot`` is the chunk id, ``runs`` the shingle hashes, ``holders`` their document frequencies, ``circles`` the
min-hash of the documents containing each shingle, and ``asked`` whether the chunk requested the shingle's total.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    columns_to_numpy,
    mix64,
    run_start_mask,
    run_slices,
    segment_sums,
    rebatch_by_keys,
)
from reshelve.llm.frames import ROW_KEY
from reshelve.llm.texts import text_batches
from reshelve.operators.tuning import estimate_source_bytes

# Target text size per chunk. Each bucket holds the shingles of about the same amount of text.
CHUNK_BYTES = 4 << 20

_MAX_INT = (1 << 31) - 1
_COUNTS_SCHEMA = "lot long, runs array<long>, holders array<int>, circles array<int>"
PARTIAL_COUNTS_SCHEMA = f"bucket long, {_COUNTS_SCHEMA}, asked array<boolean>"


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(chunk_id, batch)`` for small batches of keyed texts. The id hashes the keys of the chunk's first batch."""
    chunk_id, remaining_bytes = 0, 0
    for batch in text_batches(batches):
        if remaining_bytes <= 0:
            keys = np.bitwise_xor(*columns_to_numpy(batch, *ROW_KEY))
            chunk_id = int(mix64(keys.view(np.uint64)).view(np.int64).sum())
            remaining_bytes = CHUNK_BYTES
        remaining_bytes -= batch["text"].nbytes
        yield chunk_id, batch


def estimate_num_buckets(table: DataFrame) -> int:
    """Estimate a bucket count for a materialized table, so that buckets stay small and each partition gets several."""
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(estimate_source_bytes(table) // CHUNK_BYTES, 4 * n_partitions)


def iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same key."""
    for batch in filter(len, rebatch_by_keys(batches, [key])):
        yield from (
            batch[rows] for rows in run_slices(run_start_mask(batch[key].to_numpy()))
        )


def _flatten_list_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].flatten().to_numpy(zero_copy_only=False) for name in names]


def _build_list_columns(
    offsets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for name, values in columns.items()
    }


def build_partial_counts(
    chunk_id: int,
    buckets: int,
    shingles: np.ndarray,
    doc_hashes: np.ndarray,
    is_counted: np.ndarray,
    is_requested: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate a chunk's shingles into a batch matching ``PARTIAL_COUNTS_SCHEMA``.

    Each shingle comes with its document's hash. It adds to the document frequency (``is_counted``), requests the
    corpus-wide total (``is_requested``), or both.
    """
    order = np.argsort(shingles)
    group_starts = np.flatnonzero(run_start_mask(shingles[order]))
    distinct = shingles[order[group_starts]]
    offsets = np.append(group_starts, len(shingles))
    bucket_ids = (distinct >> 32) * buckets >> 32
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    list_columns = _build_list_columns(
        np.append(bucket_starts, len(distinct)),
        runs=distinct,
        holders=segment_sums(is_counted[order], offsets).astype(np.int32),
        circles=np.minimum.reduceat(
            np.where(is_counted, doc_hashes, _MAX_INT)[order], group_starts
        ),
        asked=segment_sums(is_requested[order], offsets) > 0,
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "lot": np.full(len(bucket_starts), chunk_id),
            **list_columns,
        }
    )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_groups(batches, "bucket"):
        shingles, doc_freqs, min_hashes, is_requested = _flatten_list_columns(
            bucket, "runs", "holders", "circles", "asked"
        )
        order = np.argsort(shingles)
        is_group_start = run_start_mask(shingles[order])
        group_starts = np.flatnonzero(is_group_start)
        group_idx = np.empty_like(order)
        group_idx[order] = np.cumsum(is_group_start) - 1
        totals = (
            np.add.reduceat(doc_freqs[order], group_starts, dtype=np.int64)
            .clip(max=_MAX_INT)
            .astype(np.int32)
        )
        output_idx = np.flatnonzero(is_requested & (totals[group_idx] > 1))
        offsets = bucket["runs"].offsets.to_numpy()
        list_columns = _build_list_columns(
            np.searchsorted(output_idx, offsets - offsets[0]),
            runs=shingles[output_idx],
            holders=totals[group_idx[output_idx]],
            circles=np.minimum.reduceat(min_hashes[order], group_starts)[
                group_idx[output_idx]
            ],
        )
        yield pa.record_batch({"lot": bucket["lot"], **list_columns}).filter(
            list_columns["runs"].value_lengths().to_numpy() > 0
        )


def prepend_counts(rows: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Partition rows by chunk (``lot``) and prepend the merged counts that each chunk requested.

    Only shingles with a document frequency above 1 are included. Read the result with ``iter_with_counts``.
    """
    counts = (
        partial_counts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_merge_partial_counts, _COUNTS_SCHEMA)
    )
    combined = counts.unionByName(rows, allowMissingColumns=True)
    return combined.repartition("lot").sortWithinPartitions(
        "lot", F.col("runs").isNull()
    )


def iter_with_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each batch of rows with its chunk's sorted shared shingles, document frequencies and document min-hashes.

    Chunks with no shared shingles are skipped.
    """
    current_chunk_id = None
    count_parts = []
    counts = None
    for batch in filter(len, batches):
        chunk_ids = batch["lot"].to_numpy()
        is_count_row = batch["runs"].is_valid().to_numpy(zero_copy_only=False)
        for rows in run_slices(run_start_mask(chunk_ids, is_count_row)):
            if current_chunk_id != chunk_ids[rows.start]:
                current_chunk_id = chunk_ids[rows.start]
                count_parts = []
                counts = None
            if is_count_row[rows.start]:
                count_parts.append(
                    _flatten_list_columns(batch[rows], "runs", "holders", "circles")
                )
            elif count_parts:
                if counts is None:
                    columns = list(map(np.concatenate, zip(*count_parts)))
                    order = np.argsort(columns[0])
                    counts = [column[order] for column in columns]
                yield batch[rows], counts


def lookup_counts(
    shingles: np.ndarray, doc_freqs: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in the sorted ``shingles`` and its document frequency, which is 1 for missing keys."""
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.searchsorted(shingles[:-1], keys[order])
    return indices, np.where(shingles[indices] == keys, doc_freqs[indices], 1)
