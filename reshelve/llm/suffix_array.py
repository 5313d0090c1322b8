"""Remove every repeated byte string of a given length from a corpus using a distributed suffix sort.

Only the first ``length`` bytes of a suffix (its window) matter. Shuffling one window per byte of text is too expensive,
so suffixes are shuffled in runs. Each window is keyed by its minimizer (``lead``), the substring with the lowest hash.
Equal windows have equal minimizers, and adjacent suffixes usually have the same one, so they can share one record.

1. A run with a unique minimizer cannot repeat and is excluded from the sort.
2. The other runs are range-partitioned by minimizer bytes using sampled splitters. Ties are broken by position, so a
   skewed minimizer is spread over many buckets.
3. Each bucket sorts its suffixes with multikey quicksort. Adjacent equal windows are repeats.
4. A bucket's first and last minimizers may span adjacent buckets. Their suffixes are compared across boundaries by
   re-sorting on longer minimizers, until the minimizer is the whole window and only each bucket's two ends remain.

Hashes only select what is sorted. Every repeat is verified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reshelve.llm.arrays import (
    GOLDEN_RATIO_64,
    columns_to_numpy,
    expand_counts,
    slices_by_weight,
    run_start_mask,
)
from reshelve.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    keyed_texts,
    unpack_rows,
    working_steps,
)
from reshelve.llm.spans import (
    bytes_outside_spans,
    merge_spans,
    text_outside_spans,
    with_spans,
)
from reshelve.llm.texts import Texts, text_batches
from reshelve.operators.joins import lookup_join
from reshelve.operators.shaping import union_all
from reshelve.schemas import BINARY, LONG, columns
from reshelve.storage.scratch import materialize

# Batch sizes: suffixes per minimizer computation, and approximate bytes of windows per sort.
SUFFIXES_PER_BATCH = 1 << 15
SORT_BATCH_BYTES = 4 << 20
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# A row with a null ``lead_at`` is a confirmed repeated byte range; any other row is a run spanning all its windows.
_SCAN_SCHEMA = columns(
    id_key=LONG, text_key=LONG, start=LONG, end=LONG, lead_at=LONG, lead_hash=LONG
)
_SORT_SCHEMA = columns(
    id_key=LONG, text_key=LONG, start=LONG, end=LONG, lead_at=LONG, bytes=BINARY
)


@dataclass(frozen=True)
class Runs:
    """Suffix runs in a ``Texts``: the text index, window byte range [start, end) and minimizer position of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray

    @property
    def lead_at(self) -> np.ndarray:
        return self.lead - self.start

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(
            self.text[index], self.start[index], self.end[index], self.lead[index]
        )


def _minimizer_changes(
    texts: Texts, num_candidates: int, lead_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes where the minimizer changes and its position: the first lowest of ``num_candidates`` hashes."""
    prefix_mask = np.uint64((1 << 8 * min(lead_length, 8)) - 1)
    for batch_start in range(
        0, len(texts.octets) - num_candidates + 1, SUFFIXES_PER_BATCH
    ):
        ranks = (
            texts.octets[
                batch_start : batch_start + SUFFIXES_PER_BATCH + num_candidates - 1
            ]
            & prefix_mask
        )
        ranks *= GOLDEN_RATIO_64
        ranks &= ~_POSITION_MASK
        ranks |= np.arange(batch_start, batch_start + len(ranks), dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        changes = np.flatnonzero(run_start_mask(ranks))
        yield changes + batch_start, (ranks[changes] & _POSITION_MASK).view(np.int64)


def suffix_runs(texts: Texts, length: int, lead_length: int) -> Runs:
    """Group all suffixes of at least ``length`` bytes into runs that share a minimizer."""
    text_idx = np.flatnonzero(texts.sizes >= length)
    if not len(text_idx):
        return Runs(text_idx, text_idx, text_idx, text_idx)
    changes, minimizers = map(
        np.concatenate,
        zip(*_minimizer_changes(texts, length - lead_length + 1, lead_length)),
    )
    is_new = run_start_mask(minimizers)
    changes = np.append(changes[is_new], len(texts.raw))
    minimizers = minimizers[is_new]
    first = texts.offsets[text_idx]
    last = texts.offsets[text_idx] + texts.sizes[text_idx] - length
    first_run = np.searchsorted(changes, first, "right") - 1
    parent_idx, step = expand_counts(
        np.searchsorted(changes, last, "right") - first_run
    )
    run_idx = first_run[parent_idx] + step
    end = np.minimum(changes[run_idx + 1] - 1, last[parent_idx]) + length
    return Runs(
        text_idx[parent_idx],
        np.maximum(changes[run_idx], first[parent_idx]),
        end,
        minimizers[run_idx],
    )


def multikey_quicksort(
    keys: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort matrix rows within groups whose first rows are flagged by ``is_start`` (Bentley and Sedgewick, 1997).

    Returns the sort order and a mask over it flagging the first of each set of equal rows. All unsorted groups advance
    together: each skips its common key prefix and does a three-way partition around a pivot on the first differing key.
    """
    order = np.arange(len(keys))
    is_start = is_start.copy()
    pending = np.arange(len(keys))
    rng = np.random.default_rng(0)
    while len(
        pending := pending[
            ~(is_start[pending] & np.append(is_start[pending][1:], True))
        ]
    ):
        group_starts = np.flatnonzero(is_start[pending])
        sizes = np.diff(group_starts, append=len(pending))
        group_ids = np.repeat(np.arange(len(group_starts)), sizes)
        rows = keys[order[pending]]
        pivot = (group_starts + rng.integers(sizes))[group_ids]
        differs = rows != rows[pivot]
        row_idx = np.arange(len(rows))
        depth = differs.argmax(axis=1)
        depth = np.minimum.reduceat(
            np.where(differs[row_idx, depth], depth, keys.shape[1]), group_starts
        )[group_ids]
        row_idx = row_idx[depth < keys.shape[1]]
        key = rows[row_idx, depth[row_idx]]
        pivot_key = rows[pivot[row_idx], depth[row_idx]]
        subgroup_ids = 3 * group_ids[row_idx] + (key >= pivot_key) + (key > pivot_key)
        pending = pending[row_idx]
        permutation = np.argsort(subgroup_ids, kind="stable")
        order[pending] = order[pending[permutation]]
        is_start[pending] = run_start_mask(subgroup_ids[permutation])
    return order, is_start


def _find_duplicate_suffixes(
    texts: Texts, starts: np.ndarray, group_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffix positions in ``starts`` whose window is duplicated within its group, in ascending order."""
    group_order = np.argsort(group_ids, kind="stable")
    starts = starts[group_order]
    is_start = run_start_mask(group_ids[group_order])
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    windows = sliding_window_view(
        np.frombuffer(texts.raw, np.uint8), -(-length // 8) * 8
    )
    is_duplicate = np.zeros(len(texts.raw), bool)
    for group_slice in slices_by_weight(np.diff(bounds) * length, SORT_BATCH_BYTES):
        rows = slice(bounds[group_slice.start], bounds[group_slice.stop])
        keys = windows[starts[rows]]
        keys[:, length:] = 0
        order, is_first = multikey_quicksort(
            keys.view(">u8").astype(np.uint64), is_start[rows]
        )
        is_duplicate[starts[rows][order]] = ~(is_first & np.append(is_first[1:], True))
    return np.flatnonzero(is_duplicate)


def _build_range_batch(
    layout: StructType, batch: pa.RecordBatch, rows: np.ndarray, **values
) -> pa.RecordBatch:
    """Build a batch of byte ranges for the documents at ``rows`` of ``batch``. Omitted columns are null."""
    schema = to_arrow_schema(layout)
    arrays = {key: batch[key].take(rows) for key in ROW_KEY} | values
    return pa.record_batch(
        [arrays.get(field.name, pa.nulls(len(rows), field.type)) for field in schema],
        schema=schema,
    )


def _repeat_periods(texts: Texts, runs: Runs, length: int) -> np.ndarray:
    """Return each run's distance to the next minimizer if its bytes repeat at that offset in the same text, else 0."""
    period = np.diff(runs.lead, append=len(texts.raw))
    is_periodic = (period < length) & (runs.end + period < texts.offsets[runs.text + 1])
    candidates = runs[is_periodic]
    is_periodic[is_periodic] = texts.equal_ranges(
        candidates.start,
        candidates.start + period[is_periodic],
        candidates.end - candidates.start,
    )
    return period * is_periodic


def _scan_suffix_runs(
    batches: Iterator[pa.RecordBatch], length: int, lead_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's suffix runs. Periodic runs are resolved here as repeats to avoid emitting one per period."""
    for batch in text_batches(batches):
        texts = Texts(batch["text"])
        build_ranges = partial(_build_range_batch, _SCAN_SCHEMA, batch)
        runs = suffix_runs(texts, length, lead_length)
        period = _repeat_periods(texts, runs, length)
        if period.any():
            periodic_runs = runs[period > 0]
            max_end = np.maximum.accumulate(periodic_runs.end + period[period > 0])
            has_gap = periodic_runs.start[1:] > max_end[:-1]
            first = periodic_runs[np.append(True, has_gap)]
            end = max_end[np.append(has_gap, True)]
            yield build_ranges(
                first.text,
                start=first.start - texts.offsets[first.text],
                end=end - texts.offsets[first.text],
            )
        runs = runs[period == 0]
        base = texts.offsets[runs.text]
        hashes = texts.hash_ranges(runs.lead, runs.lead + lead_length).view(np.int64)
        yield build_ranges(
            runs.text,
            start=runs.start - base,
            end=runs.end - base,
            lead_at=runs.lead_at,
            lead_hash=hashes,
        )


def _find_duplicate_ranges(
    bucket: pa.RecordBatch, rows: np.ndarray, minimizer_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    """Sort the suffixes of the runs at ``rows`` and return the byte ranges covered by duplicate windows.

    Equal windows have the same minimizer at the same offset, so only those suffixes need to be sorted together.
    """
    texts, (start, minimizer_offsets) = Texts(
        bucket["bytes"].take(rows)
    ), columns_to_numpy(bucket, "start", "lead_at")
    run_idx, step = expand_counts(texts.sizes - length + 1)
    group_ids = (
        minimizer_ids[rows].astype(np.int64) * length + minimizer_offsets[rows]
    )[run_idx] - step
    duplicates = _find_duplicate_suffixes(
        texts, texts.offsets[run_idx] + step, group_ids, length
    )
    first = duplicates[np.diff(duplicates, prepend=-2) > 1]
    last = duplicates[np.diff(duplicates, append=len(texts.raw)) > 1]
    run_idx = np.searchsorted(texts.offsets, first, "right") - 1
    shift = start[rows[run_idx]] - texts.offsets[run_idx]
    return _build_range_batch(
        _SORT_SCHEMA,
        bucket,
        rows[run_idx],
        start=first + shift,
        end=last + length + shift,
    )


def _resplit_runs(
    bucket: pa.RecordBatch, rows: np.ndarray, length: int, lead_length: int
) -> pa.RecordBatch:
    """Split the runs at ``rows`` into new runs using minimizers of ``lead_length`` bytes."""
    texts = Texts(bucket["bytes"].take(rows))
    runs = suffix_runs(texts, length, lead_length)
    shift = bucket["start"].to_numpy()[rows[runs.text]] - texts.offsets[runs.text]
    content = pa.array(
        [
            texts.raw[start:end]
            for start, end in zip(runs.start.tolist(), runs.end.tolist())
        ],
        pa.binary(),
    )
    positions = {
        "start": runs.start + shift,
        "end": runs.end + shift,
        "lead_at": runs.lead_at,
    }
    return _build_range_batch(
        _SORT_SCHEMA, bucket, rows[runs.text], **positions, bytes=content
    )


def _sort_buckets(
    buckets: Iterator[pa.RecordBatch], length: int, next_lead_length: int
) -> Iterator[pa.RecordBatch]:
    """For each bucket (a batch sorted by minimizer), yield repeats and boundary runs re-split on longer minimizers."""
    for bucket in filter(len, buckets):
        start, end = columns_to_numpy(bucket, "start", "end")
        minimizer_ids, content_ids = (
            bucket[name].dictionary_encode().indices.to_numpy()
            for name in ("lead", "bytes")
        )
        _, distinct, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicates = np.flatnonzero(counts[content_ids] > 1)
        yield _build_range_batch(
            _SORT_SCHEMA,
            bucket,
            duplicates,
            start=start[duplicates],
            end=end[duplicates],
        )
        candidates = distinct[
            np.bincount(minimizer_ids[distinct])[minimizer_ids[distinct]] > 1
        ]
        if len(candidates):
            yield _find_duplicate_ranges(bucket, candidates, minimizer_ids, length)
        at_boundary = (minimizer_ids[distinct] == minimizer_ids[0]) | (
            minimizer_ids[distinct] == minimizer_ids[-1]
        )
        yield _resplit_runs(bucket, distinct[at_boundary], length, next_lead_length)


def _runs_with_shared_minimizers(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs whose minimizer occurs more than once, with their bytes."""
    shared_hashes = (
        runs.groupBy("lead_hash").count().where("count > 1").select("lead_hash")
    )
    candidates = lookup_join(runs, shared_hashes, "lead_hash", "left_semi")
    candidates = materialize(
        candidates.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct("start", "end", "lead_at")).alias("runs")
        )
    )
    runs_with_text = join_by_row_key(texts, candidates, "inner").select(
        *ROW_KEY, "text", F.inline("runs")
    )
    return runs_with_text.withColumn(
        "bytes", F.expr("substring(text, int(start + 1), int(end - start))")
    ).drop("text")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return a materialized table of the byte ``spans`` to remove for each row key that has any."""
    if length < 1:
        raise ValueError("A repeated string must have at least one byte")
    minimizer_lengths = sorted({-(-length // 3), length - length // 8, length})
    texts = keyed_texts(docs)
    with working_steps(docs.sparkSession) as persist_result:
        results = materialize(
            texts.mapInArrow(
                partial(
                    _scan_suffix_runs, length=length, lead_length=minimizer_lengths[0]
                ),
                _SCAN_SCHEMA,
            )
        )
        repeats = [results.where("lead_at is null")]
        runs = _runs_with_shared_minimizers(texts, results.where("lead_at is not null"))
        for minimizer_length, next_minimizer_length in zip(
            minimizer_lengths, [*minimizer_lengths[1:], length]
        ):
            minimizer = F.expr(
                f"substring(bytes, int(lead_at + 1), {minimizer_length})"
            )
            partitioned = runs.repartitionByRange(minimizer, *ROW_KEY, "start")
            buckets = partitioned.withColumn("lead", minimizer).sortWithinPartitions(
                "lead"
            )
            sort = partial(
                _sort_buckets, length=length, next_lead_length=next_minimizer_length
            )
            results = materialize(buckets.mapInArrow(sort, _SORT_SCHEMA))
            repeats.append(results.where("lead_at is null"))
            runs = results.where("lead_at is not null")
        repeats.append(
            runs.withColumn(
                "ties", F.count("*").over(Window.partitionBy("bytes"))
            ).where("ties > 1")
        )
        return persist_result(
            merge_spans(
                union_all(
                    [ranges.select(*ROW_KEY, "start", "end") for ranges in repeats]
                )
            )
        )


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``length`` bytes that also occurs at another position.

    Adds ``removed_spans`` (maximal byte ranges), ``kept_bytes`` (the bytes outside them) and ``kept_text`` (the same
    content without partial characters). All occurrences are removed, including overlapping ones and those within a
    single text. Substrings never span texts.

    Null is treated as empty, and texts shorter than ``length`` are unchanged. Every row is a document, so duplicate
    rows count as repeats of each other; IDs may be null or non-unique. Empty input gives empty output. Existing columns
    with the same names as the added ones are overwritten.
    """
    return unpack_rows(
        with_spans(docs, repeated_spans(docs, length)),
        removed_spans=F.col("spans"),
        kept_bytes=bytes_outside_spans("bytes", "spans"),
        kept_text=text_outside_spans("bytes", "spans"),
    )
