"""Remove near-duplicates of passages in earlier documents, using compact windows (Peng, Wang and Deng, 2023).

The tokens of a text are its word shingles. For a given hash function, each node of the tokens' Cartesian tree is a
range and its minimum token, which is the MinHash of every passage in the range that contains it. Such a node is a
compact window, and a text of n words has only about 2n / t windows wide enough for a passage of t tokens.

1. Each window is joined to the first occurrence of its MinHash, so the cost is linear in a passage's number of copies.
2. An interval join across the hash functions keeps the positions where enough of them have a match.
3. Those positions are merged into candidate passages, which are verified against the shingle sets of both texts.
4. Ranges not resolved by a first occurrence are searched against all other occurrences (``stretches.py``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    binary_array,
    binary_buffers,
    columns_to_numpy,
    slices_by_weight,
    mix64,
    counts_to_offsets,
    run_start_mask,
    rebatch_by_keys,
)
from reshelve.llm.frames import (
    ROW_KEY,
    keyed_texts,
    bloom_filtered_join,
    unpack_rows,
    working_steps,
)
from reshelve.llm.shingle_counts import (
    PARTIAL_COUNTS_SCHEMA,
    prepend_counts,
    estimate_num_buckets,
    iter_groups,
    iter_chunks,
    lookup_counts,
    build_partial_counts,
    iter_with_counts,
)
from reshelve.llm.spans import merge_spans, text_outside_spans, with_spans
from reshelve.llm.stretches import (
    ALL_SHARED,
    LATER,
    REMOVED,
    REPEATED,
    SHARED,
    extract_segments,
    find_exact_repeats,
    find_near_repeats,
)
from reshelve.llm.texts import SLICE_BYTES, Texts
from reshelve.operators.joins import lookup_join
from reshelve.storage.scratch import materialize

SOURCE_KEY = ["source_id_key", "source_text_key"]
# Ties between equal tokens are broken by position times this odd number, which keeps a periodic text's tree shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Byte offsets: the starts of a window's first and last minimum-length passages, and the end of the last one.
_LOCATION_COLUMNS = [*ROW_KEY, "start", "last_start", "end"]
# A document's windows stay packed in one binary value until the shared ones have been identified.
_INT_FIELDS = [*_LOCATION_COLUMNS[2:], "function", "before", "after"]
_WINDOW_DTYPE = np.dtype(
    {
        "names": [*_INT_FIELDS, "minhash"],
        "formats": ["<i4", "<i4", "<i4", "<u2", "<u2", "<u2", "<i8"],
    }
)
_SHARED_WINDOW_SCHEMA = f"id_key long, text_key long, {' int, '.join(_INT_FIELDS)} int, minhash long, common boolean"
_PAIR_COLUMNS = [*ROW_KEY, "start", "end", *SOURCE_KEY, "source_start", "source_end"]
_PAIR_SCHEMA = ", ".join(f"{name} long" for name in _PAIR_COLUMNS)


@dataclass(frozen=True)
class PassageRules:
    """Passages of at least ``min_words`` words match if their shingle sets reach ``min_percent`` Jaccard similarity.

    A passage is a candidate if any of its ``hashes`` MinHash values occurs in an earlier document. This always holds
    for an exact duplicate, and by default has a probability of 99.8% for the shortest, least similar pair that can
    match. A passage with ``min_votes`` such values is checked against their first occurrences before the full search,
    which resolves most duplicates cheaply.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 4
    min_votes: int = 2

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the nodes (low, pivot, high) of the Cartesian trees over ranges [low, high) that span at least ``width``.

    All trees are built together, top-down, one level at a time.
    """
    ranks = np.append(hashes, np.uint64(0)) & ~_POSITION_MASK
    ranks |= (
        np.arange(len(ranks), dtype=np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _POSITION_MASK
    )
    levels = [(low[:0], low[:0], low[:0])]
    while (is_wide_enough := high - low >= width).any():
        low = low[is_wide_enough]
        high = high[is_wide_enough]
        min_ranks = np.minimum.reduceat(ranks, np.column_stack([low, high]).ravel())[
            ::2
        ]
        pivot = (
            min_ranks * np.uint64(pow(_HASH_MULTIPLIER, -1, 1 << 32)) & _POSITION_MASK
        ).view(np.int64)
        levels.append((low, pivot, high))
        low = np.column_stack([low, pivot + 1]).ravel()
        high = np.column_stack([pivot, high]).ravel()
    return list(map(np.concatenate, zip(*levels)))


def _build_windows(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for chunk_id, batch in iter_chunks(batches):
        texts = Texts(batch["text"], lower_case=True)
        words = texts.words()
        tokens = words.shingles(rules.shingle_words)
        text_low = words.offsets[:-1]
        text_high = words.offsets[1:] - rules.shingle_words + 1
        windows_by_hash = []
        for hash_idx in range(rules.hashes):
            hashes = mix64(tokens + np.uint64(hash_idx))
            low, pivot, high = compact_windows(
                hashes, text_low, text_high, rules.min_tokens
            )
            first = np.maximum(low, pivot - rules.min_tokens + 1)
            last = np.minimum(pivot, high - rules.min_tokens)
            text_idx = np.searchsorted(words.offsets, pivot, "right") - 1
            byte_offsets = np.array(
                [
                    words.starts[first],
                    words.starts[last],
                    words.ends[last + rules.min_words - 1],
                ]
            )
            neighbours = pivot + [[-rules.shingle_words], [rules.shingle_words]]
            context_idx = np.clip(
                neighbours, text_low[text_idx], text_high[text_idx] - 1
            )
            windows = np.empty(len(pivot), _WINDOW_DTYPE)
            columns = [
                *byte_offsets - texts.offsets[text_idx],
                hash_idx,
                *tokens[context_idx],
                hashes[pivot].view(np.int64),
            ]
            for name, column in zip(_WINDOW_DTYPE.names, columns):
                windows[name] = column
            windows_by_hash.append(
                (text_idx, windows.view(f"V{_WINDOW_DTYPE.itemsize}"))
            )
        text_idx, windows = map(np.concatenate, zip(*windows_by_hash))
        counts = np.bincount(text_idx, minlength=len(batch))
        packed = binary_array(
            windows[np.argsort(text_idx, kind="stable")].tobytes(),
            counts_to_offsets(counts) * _WINDOW_DTYPE.itemsize,
        )
        columns = [
            *batch.select(ROW_KEY).columns,
            np.full(len(batch), chunk_id),
            packed,
        ]
        yield pa.record_batch(columns, names=[*ROW_KEY, "lot", "windows"]).filter(
            counts > 0
        )


def _unpack_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's windows as one flat array, along with the per-document offsets."""
    packed, offsets = binary_buffers(batch["windows"])
    return packed.view(_WINDOW_DTYPE), offsets // _WINDOW_DTYPE.itemsize


def _count_minhashes(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_groups(batches, "lot"):
        minhashes = _unpack_windows(chunk)[0]["minhash"].copy()
        all_true = np.ones(len(minhashes), bool)
        yield build_partial_counts(
            chunk["lot"][0].as_py(),
            buckets,
            minhashes,
            np.zeros(len(minhashes), np.int32),
            all_true,
            all_true,
        )


def _filter_shared_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, (minhashes, counts, _) in iter_with_counts(batches):
        windows, offsets = _unpack_windows(batch)
        _, frequencies = lookup_counts(minhashes, counts, windows["minhash"].copy())
        shared_idx = np.flatnonzero(frequencies > 1)
        columns = [
            *batch.select(ROW_KEY)
            .take(np.searchsorted(offsets, shared_idx, "right") - 1)
            .columns,
            *(windows[name][shared_idx].astype(np.int32) for name in _INT_FIELDS),
            windows["minhash"][shared_idx],
            frequencies[shared_idx] > 2,
        ]
        yield pa.record_batch(
            columns, names=[*ROW_KEY, *_INT_FIELDS, "minhash", "common"]
        )


def _shared_windows(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize the windows whose MinHash occurs at least twice. ``common`` flags more than two occurrences."""
    with working_steps(docs.sparkSession) as checkpoint:
        schema = "id_key long, text_key long, lot long, windows binary"
        windows = materialize(
            keyed_texts(docs).mapInArrow(partial(_build_windows, rules=rules), schema)
        )
        partial_counts = windows.select("lot", "windows").mapInArrow(
            partial(_count_minhashes, buckets=estimate_num_buckets(windows)),
            PARTIAL_COUNTS_SCHEMA,
        )
        return checkpoint(
            prepend_counts(windows, partial_counts).mapInArrow(
                _filter_shared_windows, _SHARED_WINDOW_SCHEMA
            )
        )


def _join_first_occurrences(windows: DataFrame) -> DataFrame:
    """Join each window to the first occurrence of its MinHash. ``elsewhere`` flags values found in another document.

    With more than two occurrences, the first may only share a phrase. In that case the window is ``paired`` with the
    first occurrence that also has the same words before the token, and with the first that has the same words after
    it. Those two rows have ``context`` > 0.
    """
    context_keys = F.array(
        "minhash",
        *(F.xxhash64("minhash", F.lit(side), side) for side in ("before", "after")),
    )
    join_keys = F.when(F.col("common"), context_keys).otherwise(F.array("minhash"))
    keyed = windows.select(
        *_LOCATION_COLUMNS,
        "function",
        "common",
        F.posexplode(join_keys).alias("context", "key"),
    )
    in_multiple_docs = (F.min("id_key") != F.max("id_key")) | (
        F.min("text_key") != F.max("text_key")
    )
    first_occurrences = keyed.groupBy("key").agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"),
        in_multiple_docs.alias("elsewhere"),
    )
    source_cols = (
        F.col("first")[name].alias(f"source_{name}") for name in _PAIR_COLUMNS[:4]
    )
    joined = lookup_join(
        keyed,
        first_occurrences.filter("elsewhere").select("key", "elsewhere", *source_cols),
        "key",
    )
    joined = joined.filter("elsewhere or context = 0").fillna(False).fillna(0)
    is_later = F.expr(
        "elsewhere and (id_key != source_id_key or text_key != source_text_key)"
    )
    is_paired = is_later & F.expr("context > 0 or not common")
    return joined.withColumns({"later": is_later, "paired": is_paired}).drop(
        "key", "common"
    )


def _has_min_votes(
    starts: np.ndarray, ends: np.ndarray, vote_mask: np.ndarray, min_votes: int
) -> np.ndarray:
    """Flag the intervals containing a point covered by at least ``min_votes`` of the intervals in ``vote_mask``.

    Intervals are inclusive at both ends and must be sorted by start.
    """
    points = starts[vote_mask]
    coverage = np.searchsorted(points, points, "right") - np.searchsorted(
        np.sort(ends[vote_mask]), points
    )
    covered_points = points[coverage >= min_votes]
    return np.searchsorted(covered_points, ends, "right") > np.searchsorted(
        covered_points, starts
    )


def _group_overlapping_ranges(
    group: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Split each group into clusters of overlapping ranges and return the cluster id of each range."""
    starts = (group << 32) + starts
    ends = (group << 32) + ends
    order = np.argsort(starts)
    cluster_ids = np.empty_like(order)
    cluster_ids[order] = counts_to_offsets(
        starts[order][1:] > np.maximum.accumulate(ends[order])[:-1]
    )
    return cluster_ids


def _candidate_pairs(batch: pa.RecordBatch, min_votes: int) -> Iterator[list]:
    """Yield the columns of the candidate pairs. The input has at most two rows per window."""
    doc_idx = np.cumsum(run_start_mask(*columns_to_numpy(batch, *ROW_KEY)))
    start, last_start, hash_idx = columns_to_numpy(
        batch, "start", "last_start", "function"
    )
    vote_mask = run_start_mask(doc_idx, start, hash_idx)
    rows = np.flatnonzero(
        _has_min_votes(
            (doc_idx << 32) + start, (doc_idx << 32) + last_start, vote_mask, min_votes
        )
    )
    if not len(rows):
        return
    pair_keys = [
        column[rows] for column in (*columns_to_numpy(batch, *SOURCE_KEY), doc_idx)
    ]
    pair_order = np.lexsort(pair_keys)
    candidates = batch.select(_PAIR_COLUMNS).take(rows[pair_order])
    cluster_ids = np.cumsum(
        run_start_mask(*(column[pair_order] for column in pair_keys))
    )
    for prefix in ("", "source_"):
        cluster_ids = _group_overlapping_ranges(
            cluster_ids, *columns_to_numpy(candidates, f"{prefix}start", f"{prefix}end")
        )
    cluster_order = np.argsort(cluster_ids)
    cluster_starts = np.flatnonzero(run_start_mask(cluster_ids[cluster_order]))
    merged = [
        (np.maximum if name.endswith("end") else np.minimum)
        .reduceat(column[cluster_order], cluster_starts)
        .astype(np.int64)
        for name, column in zip(
            _PAIR_COLUMNS, columns_to_numpy(candidates, *_PAIR_COLUMNS)
        )
    ]
    yield [*merged, pa.nulls(len(cluster_starts), pa.int32())]


def _marks(batch: pa.RecordBatch, rules: PassageRules) -> Iterator[list]:
    """Yield the columns of the byte ranges whose MinHash values make them possible duplicates, regardless of source."""
    doc_idx = np.cumsum(run_start_mask(*columns_to_numpy(batch, *ROW_KEY)))
    start, last_start, end, hash_idx = columns_to_numpy(
        batch, "start", "last_start", "end", "function"
    )
    vote_mask = run_start_mask(doc_idx, start, hash_idx)
    base = doc_idx << 32
    is_later, in_multiple_docs = (
        vote_mask & column for column in columns_to_numpy(batch, "later", "elsewhere")
    )
    for mark, mask, min_votes in (
        (SHARED, vote_mask, 1),
        (LATER, is_later, 1),
        (ALL_SHARED, in_multiple_docs, rules.hashes),
    ):
        rows = np.flatnonzero(
            mask & _has_min_votes(base + start, base + last_start, mask, min_votes)
        )
        if len(rows):
            cluster_starts = np.flatnonzero(
                run_start_mask(
                    _group_overlapping_ranges(doc_idx[rows], start[rows], end[rows])
                )
            )
            merged = np.array(
                [
                    start[rows[cluster_starts]],
                    np.maximum.reduceat(end[rows], cluster_starts),
                ],
                np.int64,
            )
            keys = batch.select(ROW_KEY).take(rows[cluster_starts]).columns
            yield [
                *keys,
                *merged,
                *[pa.nulls(len(cluster_starts), pa.int64())] * 4,
                np.full(len(cluster_starts), mark, np.int32),
            ]


def _interval_join(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, rebatch_by_keys(batches, ROW_KEY)):
        candidates = _candidate_pairs(batch.filter(batch["paired"]), rules.min_votes)
        marks = _marks(batch.filter(batch["context"].to_numpy() == 0), rules)
        yield from (
            pa.record_batch(columns, names=[*_PAIR_COLUMNS, "mark"])
            for columns in (*candidates, *marks)
        )


def _find_candidate_ranges(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize the byte ranges that have either a ``mark`` or a candidate source."""
    with working_steps(docs.sparkSession) as checkpoint:
        windows = _join_first_occurrences(_shared_windows(docs, rules))
        windows = windows.repartition(*ROW_KEY).sortWithinPartitions(
            *ROW_KEY, "start", "function"
        )
        return checkpoint(
            windows.mapInArrow(
                partial(_interval_join, rules=rules), f"{_PAIR_SCHEMA}, mark int"
            )
        )


def _with_passage(pairs: DataFrame, passages: DataFrame, prefix: str) -> DataFrame:
    """Join in one side's passage bytes. Each distinct passage is extracted once, however many pairs reference it."""
    key_cols = [*ROW_KEY, "start", "end"]
    join_keys = [f"{prefix}{name}" for name in key_cols]
    return lookup_join(
        pairs,
        passages.select(*key_cols, "passage").toDF(*join_keys, f"{prefix}passage"),
        join_keys,
        "inner",
        stored=True,
    )


def _extract_passages(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    ranges = (
        _union_pair_sides(pairs)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    texts = bloom_filtered_join(keyed_texts(docs), materialize(ranges), ROW_KEY)
    exploded = texts.select(*ROW_KEY, "text", F.inline("ranges"))
    return exploded.withColumn(
        "passage", F.expr("substring(text, int(start + 1), int(end - start))")
    ).drop("text")


def _union_pair_sides(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_PAIR_COLUMNS[:4]).union(pairs.select(*_PAIR_COLUMNS[4:]))


def _widest_gap(positions: list[int]) -> tuple[int, int, int]:
    """Return (width, tie-breaker, end) of the widest gap between positions, preferring the most central on ties."""
    midpoint = (positions[0] + positions[-1]) // 2
    gaps = (
        (end - start, -abs(end - midpoint), end)
        for start, end in pairwise(positions)
        if end > start + 1
    )
    return max(gaps, default=(0, 0, 0))


def matching_parts(
    own: list[int], other: list[int], rules: PassageRules
) -> Iterator[tuple[range, range]]:
    """Yield pairs of token ranges that start and end with shared tokens and meet the length and Jaccard thresholds.

    A pair below the Jaccard threshold is split at the longest run of unshared tokens, and both halves are retried.
    """
    stack = [(range(len(own)), range(len(other)))]
    while stack:
        left, right = stack.pop()
        left_tokens = own[left.start : left.stop]
        right_tokens = other[right.start : right.stop]
        if len(left) >= rules.min_tokens and left_tokens == right_tokens:
            yield left, right
            continue
        shared = set(left_tokens).intersection(right_tokens)
        left_idx = [i for i in left if own[i] in shared]
        right_idx = [i for i in right if other[i] in shared]
        if (
            not shared
            or min(left_idx[-1] - left_idx[0], right_idx[-1] - right_idx[0]) + 1
            < rules.min_tokens
        ):
            continue
        left, right = range(left_idx[0], left_idx[-1] + 1), range(
            right_idx[0], right_idx[-1] + 1
        )
        union = {*own[left.start : left.stop], *other[right.start : right.stop]}
        if 100 * len(shared) >= rules.min_percent * len(union):
            yield left, right
        elif (left_gap := _widest_gap(left_idx)) >= (
            right_gap := _widest_gap(right_idx)
        ):
            stack += [
                (range(left.start, left_gap[-1]), right),
                (range(left_gap[-1], left.stop), right),
            ]
        else:
            stack += [
                (left, range(right.start, right_gap[-1])),
                (left, range(right_gap[-1], right.stop)),
            ]


class _PassageBatch:
    """Tokenized passages for one side of a batch of candidate pairs."""

    def __init__(self, batch: pa.RecordBatch, prefix: str, shingle_words: int):
        texts = Texts(batch[f"{prefix}passage"], lower_case=True)
        self._words = texts.words()
        self._tokens = self._words.shingles(shingle_words)
        self._overhang = shingle_words - 1
        self._shift = batch[f"{prefix}start"].to_numpy() - texts.offsets[:-1]

    def tokens(self, row: int) -> list[int]:
        return self._tokens[
            self._words.offsets[row] : self._words.offsets[row + 1] - self._overhang
        ].tolist()

    def byte_range(self, row: int, token_range: range) -> tuple[int, int]:
        """Convert a token range within a passage to byte offsets in its document."""
        first, last = self._words.offsets[row] + [
            token_range[0],
            token_range[-1] + self._overhang,
        ]
        return (
            self._words.starts[first] + self._shift[row],
            self._words.ends[last] + self._shift[row],
        )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        start, end = columns_to_numpy(input_batch, "start", "end")
        for batch in (
            input_batch[rows] for rows in slices_by_weight(end - start, SLICE_BYTES)
        ):
            target, source = (
                _PassageBatch(batch, prefix, rules.shingle_words)
                for prefix in ("", "source_")
            )
            matches = [
                (
                    row,
                    *target.byte_range(row, target_range),
                    *source.byte_range(row, source_range),
                )
                for row in range(len(batch))
                for target_range, source_range in matching_parts(
                    target.tokens(row), source.tokens(row), rules
                )
            ]
            rows, *ranges = np.array(matches, np.int64).reshape(-1, 5).T
            keys = batch.select([*ROW_KEY, *SOURCE_KEY]).take(rows).columns
            yield pa.record_batch(
                [*keys[:2], *ranges[:2], *keys[2:], *ranges[2:]], names=_PAIR_COLUMNS
            )


def _verified_pairs(
    docs: DataFrame, pairs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Materialize the passages that match one of the first occurrences they were paired with."""
    with working_steps(docs.sparkSession) as checkpoint:
        passages = materialize(_extract_passages(docs, pairs))
        candidates = _with_passage(
            _with_passage(pairs, passages, "source_"), passages, ""
        )
        return checkpoint(
            candidates.mapInArrow(partial(_verify_batches, rules=rules), _PAIR_SCHEMA)
        )


def _first_pass(docs: DataFrame, rules: PassageRules) -> tuple[DataFrame, DataFrame]:
    """Return the byte ranges verified against first occurrences, and the materialized segments left to search."""
    with working_steps(docs.sparkSession) as checkpoint:
        candidates = _find_candidate_ranges(docs, rules)
        pairs = _verified_pairs(
            docs, candidates.filter("mark is null").drop("mark"), rules
        )
        duplicates = pairs.select(*_PAIR_COLUMNS[:4], F.lit(True).alias("removed"))
        verified = checkpoint(
            duplicates.union(pairs.select(*_PAIR_COLUMNS[4:], F.lit(False)))
        )
        resolved = verified.select(
            *_PAIR_COLUMNS[:4], F.when(F.col("removed"), REMOVED).otherwise(REPEATED)
        )
        marked = candidates.filter("mark is not null").select(
            *_PAIR_COLUMNS[:4], "mark"
        )
        return verified, checkpoint(
            extract_segments(docs, marked.union(resolved), rules)
        )


def _find_repeated_ranges(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize the byte ranges of repeated passages, flagged as ``removed`` if they occur in an earlier document."""
    with working_steps(docs.sparkSession) as checkpoint:
        verified, segments = _first_pass(docs, rules)
        near_repeats = find_near_repeats(
            segments, rules, partial(matching_parts, rules=rules)
        )
        return checkpoint(
            verified.union(find_exact_repeats(segments, rules)).union(near_repeats)
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove near-duplicate passages of ``text`` across documents, keeping the occurrence with the smallest id.

    Adds ``repeated_spans`` (byte offsets of all repeated passages, including retained ones), ``removed_spans`` and
    ``kept_text``, the text outside the removed spans. Text is split on ASCII whitespace, and only A to Z are
    lowercased. Every span is verified. Exact duplicates are always found, and near-duplicates with the probability
    documented in ``PassageRules``, regardless of how many other texts contain parts of them.

    Null text is treated as empty. Short texts and repeats within a single text are left unchanged. Rows with the same
    id and text are treated as one document and get the same result. Null ids sort last, and ties between ids are broken
    by a hash of the text. Empty input returns no rows. Existing columns named like the added ones are overwritten.
    """
    with working_steps(docs.sparkSession) as checkpoint:
        ranges = _find_repeated_ranges(docs, rules)
        repeated = merge_spans(ranges.drop("removed").distinct()).withColumnRenamed(
            "spans", "repeated"
        )
        spans = checkpoint(
            repeated.join(merge_spans(ranges.filter("removed")), ROW_KEY, "left")
        )
    return unpack_rows(
        with_spans(docs, spans),
        repeated_spans=F.col("repeated"),
        removed_spans=F.col("spans"),
        kept_text=text_outside_spans("bytes", "spans"),
    )
