"""Search all candidates for repeated passages left unresolved by the first occurrence of each min-hash.

The first occurrence may contain only one line of a passage, or a distant variant. Two searches cover these cases:

- Shingles of ``min_words`` words are grouped by hash, which finds every exact repeat in linear work.
- A segment that is not fully removed is verified against successive earlier candidates, until no more of it can match
  or the candidates are exhausted. Its most frequent tokens are not probed if they cannot form a match on their own.
  Candidates that share too few tokens are pruned, and the rest are verified in batches (``alignments.py``).
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.llm.alignments import Repeats, find_common_runs, find_similar_segments
from reshelve.llm.arrays import (
    binary_buffers,
    columns_to_numpy,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
    run_slices,
)
from reshelve.llm.bloom import flag_bloom_matches
from reshelve.llm.frames import ROW_KEY, keyed_texts, bloom_filtered_join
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
from reshelve.llm.texts import Texts, Words, text_batches
from reshelve.operators.joins import lookup_join
from reshelve.storage.scratch import materialize

if TYPE_CHECKING:
    from reshelve.llm.passages import PassageRules

# Byte range marks: some min-hashes occur in other windows (SHARED), all occur in other documents (ALL_SHARED), or some
# occur in earlier documents (LATER); the range is a verified repeat (REPEATED), or a verified later copy (REMOVED).
SHARED, ALL_SHARED, LATER, REPEATED, REMOVED = MARKS = range(5)
# Segment kinds: candidate source of a passage, resolved or unresolved exact repeat, and possible near duplicate.
HELD, SETTLED, UNSETTLED, UNCUT = range(4)
# Each token group's candidates are hash-partitioned into blocks of about this size. A task keeps one block in memory.
BLOCK_HOLDERS = 1000
# Budget per verification round (segment tokens x candidates). The first round is smaller, as it resolves most copies.
_TURN_TOKENS = 1 << 17
_FIRST_TURN_TOKENS = 1 << 13
# Periodic texts have equal tokens nearly everywhere. Above this many matching pairs per token, compare them as sets.
_PAIRS_PER_TOKEN = 8

_SEGMENT_KEY = [*ROW_KEY, "start"]
_SEGMENT_KEY_SCHEMA = "id_key long, text_key long, start long"
_SPANS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in [*_SEGMENT_KEY, "end"]), ("removed", pa.bool_())]
)
_PROBE_TYPES = [pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]

Matcher = Callable[[list[int], list[int]], Iterator[tuple[range, range]]]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts, Words]]:
    for batch in text_batches(batches):
        texts = Texts(batch["text"], lower_case=True)
        yield batch, texts, texts.words()


def _covered_word_mask(
    words: Words, starts: np.ndarray, ends: np.ndarray, num_gaps: int
) -> np.ndarray:
    """Return a mask of the words whose next ``num_gaps`` inter-word gaps are all covered by the byte ranges."""
    size = len(words.starts) + num_gaps
    start_counts = np.bincount(np.searchsorted(words.starts, starts), minlength=size)
    end_counts = np.bincount(np.searchsorted(words.ends, ends), minlength=size)
    covered = counts_to_offsets(np.cumsum(start_counts - end_counts) > 0)
    return covered[num_gaps:size] - covered[: size - num_gaps] == num_gaps


def _segment_batches(
    batches: Iterator[pa.RecordBatch], rules: "PassageRules"
) -> Iterator[pa.RecordBatch]:
    num_gaps = rules.min_words - 1
    for chunk_id, batch in iter_chunks(batches):
        texts = Texts(batch["text"], lower_case=True)
        words = texts.words()
        start, end, mark = (
            field.to_numpy() for field in batch["ranges"].flatten().flatten()
        )
        shift = np.repeat(
            texts.offsets[:-1], batch["ranges"].value_lengths().to_numpy()
        )
        ranges = [
            ((start + shift)[mark == mark_type], (end + shift)[mark == mark_type])
            for mark_type in MARKS
        ]
        covered = [_covered_word_mask(words, *bounds, num_gaps) for bounds in ranges]
        remaining = ~_covered_word_mask(
            words, *ranges[REMOVED], max(1, rules.shingle_words - 1)
        )
        resolved = covered[REMOVED] | (covered[REPEATED] & ~covered[LATER])
        masks_by_kind = {
            HELD: covered[SHARED],
            SETTLED: covered[ALL_SHARED] & resolved,
            UNSETTLED: covered[ALL_SHARED] & ~resolved,
            UNCUT: covered[LATER],
        }
        for kind, word_mask in masks_by_kind.items():
            edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
            first, last = edges[0::2], edges[1::2] - 1
            token_masks = [None] * len(first)
            if kind == UNCUT:
                remaining_cumsum = counts_to_offsets(remaining)
                has_remaining = (
                    remaining_cumsum[last + rules.min_tokens] > remaining_cumsum[first]
                )
                first, last = first[has_remaining], last[has_remaining]
                token_masks = [
                    remaining[low:high].tobytes()
                    for low, high in zip(first, last + rules.min_tokens)
                ]
            starts, ends = words.starts[first], words.ends[last + num_gaps]
            row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
            columns = [
                *batch.select(ROW_KEY).take(row_idx).columns,
                starts - texts.offsets[row_idx],
                pa.array(
                    [
                        texts.raw[low:high]
                        for low, high in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
                pa.array(token_masks, pa.binary()),
                np.full(len(row_idx), kind, np.int32),
                np.full(len(row_idx), chunk_id, np.int64),
            ]
            yield pa.record_batch(
                columns, names=[*_SEGMENT_KEY, "text", "uncut", "kind", "lot"]
            )


def extract_segments(
    docs: DataFrame, marked_ranges: DataFrame, rules: "PassageRules"
) -> DataFrame:
    """Extract the ``start``, ``text`` and ``kind`` of each segment to search from byte ranges labelled with a ``mark``.

    For possible near duplicates, ``uncut`` is a mask with one byte per token, set if the token is not yet removed.
    Segments of neighbouring documents share a chunk ID in ``lot``.
    """
    ranges = marked_ranges.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end", "mark")).alias("ranges")
    )
    texts = bloom_filtered_join(keyed_texts(docs), materialize(ranges), ROW_KEY)
    schema = f"{_SEGMENT_KEY_SCHEMA}, text binary, uncut binary, kind int, lot long"
    return texts.mapInArrow(partial(_segment_batches, rules=rules), schema)


def _filter_by_kind(segments: DataFrame, kind: int, *extra_columns: str) -> DataFrame:
    return segments.filter(F.col("kind") == kind).select(
        *_SEGMENT_KEY, "text", *extra_columns
    )


def _shingle_positions(
    words: Words, width: int, distinct: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and hash of each shingle, deduplicated per text if ``distinct``."""
    row_idx, position = expand_counts(words.counts - width + 1)
    word_idx = words.offsets[row_idx] + position
    hashes = words.shingles(width)[word_idx]
    if not distinct:
        return row_idx, word_idx, hashes
    keys = hashes + mix64(row_idx.astype(np.uint64))
    order = np.argsort(keys)
    distinct_mask = np.empty(len(keys), bool)
    distinct_mask[order] = run_start_mask(keys[order])
    return row_idx[distinct_mask], word_idx[distinct_mask], hashes[distinct_mask]


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts, words in _tokenize_batches(batches):
        row_idx, word_idx, hashes = _shingle_positions(words, width)
        bounds = (
            np.array([words.starts[word_idx], words.ends[word_idx + width - 1]])
            - texts.offsets[row_idx]
        )
        columns = [
            *batch.select(_SEGMENT_KEY).take(row_idx).columns,
            *bounds.astype(np.int32),
            hashes.view(np.int64),
        ]
        yield pa.record_batch(columns, names=[*_SEGMENT_KEY, "low", "high", "run"])


def _explode_shingles(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, with its hash (``run``) and its byte range [``low``, ``high``) in the segment."""
    return segments.mapInArrow(
        partial(_shingle_batches, width=width),
        f"{_SEGMENT_KEY_SCHEMA}, low int, high int, run long",
    )


def _shingle_set_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, _, words in _tokenize_batches(batches):
        row_idx, _, hashes = _shingle_positions(words, width, True)
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(np.int32)
        yield batch.select(_SEGMENT_KEY).append_column(
            "runs", pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        )


def _distinct_shingles(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per segment and distinct shingle hash (``run``)."""
    shingle_sets = segments.mapInArrow(
        partial(_shingle_set_batches, width=width),
        f"{_SEGMENT_KEY_SCHEMA}, runs array<long>",
    )
    return shingle_sets.select(*_SEGMENT_KEY, F.explode("runs").alias("run"))


def find_exact_repeats(segments: DataFrame, rules: "PassageRules") -> DataFrame:
    """Return the byte ranges of unresolved shingles found in another document; ``removed`` if in an earlier one."""
    unresolved = materialize(
        _explode_shingles(_filter_by_kind(segments, UNSETTLED), rules.min_words)
    )
    resolved = flag_bloom_matches(
        _distinct_shingles(_filter_by_kind(segments, SETTLED), rules.min_words),
        unresolved,
        F.xxhash64("run"),
    )
    occurrences = (
        resolved.filter("possible")
        .drop("possible")
        .unionByName(unresolved.drop("low", "high"))
    )
    doc_key = F.struct(*ROW_KEY)
    doc_bounds = occurrences.groupBy("run").agg(
        F.min(doc_key).alias("first"), F.max(doc_key).alias("last")
    )
    repeated = materialize(doc_bounds.filter("first != last").drop("last"))
    return lookup_join(unresolved, repeated, "run", "inner", stored=True).select(
        *ROW_KEY,
        (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.col("high")).alias("end"),
        (doc_key != F.col("first")).alias("removed"),
    )


class MatchBound:
    """Upper bounds on a segment's passage scores, given the tokens another text shares. A match scores at least 0.

    Similarity is set-based: a missing token counts once, and a shared token at most once per minimum-length passage.
    Several segments may be concatenated, with each token's segment index in ``segment_idx``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        rules: "PassageRules",
        segment_idx: np.ndarray | int = 0,
    ):
        self.repeats = Repeats.of(tokens)
        earlier = self.repeats.earlier
        later = self.repeats.later
        in_window = later - earlier < rules.min_tokens
        self._missing = np.full(len(tokens), -rules.min_percent)
        self._entering, self._leaving = np.full(
            (2, len(tokens)), 100 - rules.min_percent
        )
        self._missing[later] = self._entering[later[in_window]] = self._leaving[
            earlier[in_window]
        ] = 0
        self._places = np.arange(len(tokens))
        self._width = rules.min_tokens
        self._base = segment_idx << 40
        self.rules = rules
        self._close = (earlier[in_window], later[in_window])

    @cached_property
    def fewest_shared(self) -> int:
        """The minimum number of distinct shared tokens in a match."""
        exited, entered = (
            counts_to_offsets(np.bincount(idx, minlength=len(self._places)))
            for idx in self._close
        )
        max_repeats = (entered[self._width :] - exited[: -self._width]).max()
        return -(-(self._width - max_repeats) * self.rules.min_percent // 100)

    def scores(
        self, shared: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-token start scores, end scores and latest valid starts. A passage scores end minus start."""
        end_scores = (
            np.where(shared, self._entering, self._missing).cumsum() - self._base
        )
        deltas = np.where(shared, self._leaving, self._missing)
        start_scores = np.where(
            shared, deltas.cumsum() - deltas - self._base, np.iinfo(np.int64).max
        )
        last_remaining = np.maximum.accumulate(
            np.where(shared & remaining, self._places, -1)
        )
        return (
            start_scores,
            end_scores,
            np.minimum(self._places - self._width + 1, last_remaining),
        )

    def ends(self, shared: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a match that shares a ``remaining`` token could end."""
        return _is_match_end(shared, *self.scores(shared, remaining))


def _is_match_end(
    shared: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    latest_start: np.ndarray,
) -> np.ndarray:
    min_start_scores = np.minimum.accumulate(start_scores)[np.maximum(latest_start, 0)]
    return shared & (latest_start >= 0) & (end_scores >= min_start_scores)


def select_probe_tokens(
    tokens: np.ndarray,
    holders: np.ndarray,
    remaining: np.ndarray,
    rules: "PassageRules",
) -> Iterator[int]:
    """Yield the positions of rare tokens such that every match sharing a ``remaining`` token contains at least one.

    Greedily selects the rarest tokens of a possible match until the unselected shared tokens can no longer form one.
    """
    available = holders > 1
    bound = MatchBound(tokens, rules)
    while True:
        start_scores, end_scores, latest_start = bound.scores(available, remaining)
        is_end = _is_match_end(available, start_scores, end_scores, latest_start)
        if not is_end.any():
            return
        last = is_end.argmax()
        first = np.flatnonzero(
            start_scores[: latest_start[last] + 1] <= end_scores[last]
        )[-1]
        positions = first + np.flatnonzero(available[first : last + 1])
        rarest = positions[holders[positions] == holders[positions].min()]
        yield from rarest
        available[rarest] = False


def _count_tokens(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's partial token counts for HELD segments and count requests for UNCUT segments."""
    for chunk in iter_groups(batches, "lot"):
        token_arrays = []
        for batch, _, words in _tokenize_batches([chunk]):
            row_idx, _, hashes = _shingle_positions(words, width, True)
            groups, kind = columns_to_numpy(batch, "circle", "kind")
            token_arrays.append(
                (
                    hashes.view(np.int64),
                    groups[row_idx],
                    kind[row_idx] == HELD,
                    kind[row_idx] == UNCUT,
                )
            )
        yield build_partial_counts(
            chunk["lot"][0].as_py(), buckets, *map(np.concatenate, zip(*token_arrays))
        )


def _build_probes(
    batches: Iterator[pa.RecordBatch], rules: "PassageRules"
) -> Iterator[pa.RecordBatch]:
    """Yield a row per segment and token group, with its probe tokens (``sought``) and earlier groups' (``tried``)."""
    with_counts = (
        (*tokenized, *counts)
        for rows, counts in iter_with_counts(batches)
        for tokenized in _tokenize_batches([rows])
    )
    for batch, _, words, vocabulary, counts, all_groups in with_counts:
        segment_idx, _, hashes = _shingle_positions(words, rules.shingle_words)
        tokens = hashes.view(np.int64)
        offsets = counts_to_offsets(words.counts - rules.shingle_words + 1)
        vocab_idx, frequencies = lookup_counts(vocabulary, counts, tokens)
        remaining = binary_buffers(batch["uncut"])[0].view(bool)
        possible_ends = MatchBound(
            hashes + mix64(segment_idx.astype(np.uint64)), rules, segment_idx
        ).ends(frequencies > 1, remaining)
        probes = []
        for row in np.unique(segment_idx[possible_ends]):
            span = slice(offsets[row], offsets[row + 1])
            probe_idx = span.start + np.fromiter(
                select_probe_tokens(
                    tokens[span], frequencies[span], remaining[span], rules
                ),
                np.int64,
            )
            entries, shared = (
                np.unique(vocab_idx[probe_idx]),
                (frequencies[span] > 1).tobytes(),
            )
            probe_tokens, groups = vocabulary[entries], all_groups[entries]
            probes += [
                (
                    row,
                    shared,
                    group,
                    probe_tokens[groups == group],
                    probe_tokens[groups < group],
                )
                for group in set(groups)
            ]
        if probes:
            rows, *columns = map(list, zip(*probes))
            columns = [
                *batch.select([*_SEGMENT_KEY, "text", "uncut"]).take(rows).columns,
                *map(pa.array, columns, _PROBE_TYPES),
            ]
            yield pa.record_batch(
                columns,
                [*_SEGMENT_KEY, "text", "uncut", "shared", "circle", "sought", "tried"],
            )


class _Segment:
    """A segment's tokens and their byte offsets in the document."""

    def __init__(
        self,
        document: tuple[int, int],
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.document, self.tokens = document, tokens
        self._starts, self._ends = starts, ends

    def span(self, tokens: range, removed: bool) -> tuple:
        return (
            *self.document,
            int(self._starts[tokens[0]]),
            int(self._ends[tokens[-1]]),
            removed,
        )


class _IndexedBlock:
    """Sorted candidate segments (``holders``), concatenated, with an inverted index: (token, candidate) -> positions."""

    def __init__(self, holders: list[_Segment]):
        self.holders = holders
        self.sizes = np.array([len(candidate.tokens) for candidate in holders])
        self.offsets, self.holder = counts_to_offsets(self.sizes), np.repeat(
            np.arange(len(holders)), self.sizes
        )
        tokens = np.concatenate([candidate.tokens for candidate in holders])
        order = np.argsort(tokens)
        is_new_token = run_start_mask(tokens[order])
        key_prefix = (is_new_token.cumsum() - 1) << 32
        self._tokens = tokens[order[is_new_token]]
        self._places = np.sort(key_prefix + order) - key_prefix
        keys = key_prefix + self.holder[self._places]
        is_new_entry = run_start_mask(keys)
        self._entries = keys[is_new_entry]
        self._firsts = np.append(np.flatnonzero(is_new_entry), len(keys))
        self.repeats = Repeats(self._places, is_new_entry)

    def entries(
        self, tokens: np.ndarray, first: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``tokens`` in candidates [first, end), returning each hit's token, candidate and entry indices."""
        token_ids = np.searchsorted(self._tokens[:-1], tokens)
        low, high = (
            np.searchsorted(self._entries, (token_ids << 32) + candidate_idx)
            for candidate_idx in (first, end)
        )
        token_idx, entry_idx = _expand_ranges(
            low, (high - low) * (self._tokens[token_ids] == tokens)
        )
        return token_idx, self._entries[entry_idx] & 0xFFFFFFFF, entry_idx

    def counts(self, entries: np.ndarray) -> np.ndarray:
        return self._firsts[entries + 1] - self._firsts[entries]

    def places(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``entries`` and the token position of every occurrence of the given entries."""
        entry_idx, posting_idx = _expand_ranges(
            self._firsts[entries], self.counts(entries)
        )
        return entry_idx, self._places[posting_idx]

    def turns(
        self, query: _Segment, probe_tokens: np.ndarray, prior_tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a mask per round of the candidates in earlier documents that have a probe token and no prior token."""
        num_earlier = bisect_left(
            self.holders, query.document, key=lambda candidate: candidate.document
        )
        cumulative_cost = np.arange(num_earlier) * len(query.tokens)
        for rows in run_slices(
            run_start_mask((cumulative_cost - _FIRST_TURN_TOKENS) // _TURN_TOKENS)
        ):
            selected = np.zeros(num_earlier, bool)
            selected[self.entries(probe_tokens, rows.start, rows.stop)[1]] = True
            if len(prior_tokens) and selected.any():
                selected[self.entries(prior_tokens, rows.start, rows.stop)[1]] = False
            if selected.any():
                yield selected


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range [start, start + count), returning the range index and value of every element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, (starts + counts - counts.cumsum())[range_idx] + np.arange(
        len(range_idx)
    )


def _find_matches(
    query: _Segment,
    bound: MatchBound,
    block: _IndexedBlock,
    selected: np.ndarray,
    remaining: np.ndarray,
    match: Matcher,
) -> np.ndarray:
    """Return matches with the selected candidates in ``find_similar_segments`` format, with per-candidate positions."""
    selected_idx = np.flatnonzero(selected)
    query_pos, candidate_idx, entry_idx = block.entries(
        query.tokens, selected_idx[0], selected_idx[-1] + 1
    )
    selected = selected & (
        np.bincount(candidate_idx, minlength=len(selected)) >= bound.fewest_shared
    )
    if not selected.any():
        return np.empty((5, 0), np.int64)
    selected &= (
        np.bincount(candidate_idx[remaining[query_pos]], minlength=len(selected)) > 0
    )
    pair_counts = np.bincount(candidate_idx, block.counts(entry_idx), len(selected))
    is_periodic = selected & (
        pair_counts
        > _PAIRS_PER_TOKEN * (len(query.tokens) + block.sizes[: len(selected)])
    )
    hit_mask = (selected & ~is_periodic)[candidate_idx]
    hit_idx, block_pos = block.places(entry_idx[hit_mask])
    runs = find_common_runs(
        query_pos[hit_mask][hit_idx],
        block_pos,
        block.holder,
        bound.repeats,
        block.repeats,
    )
    aligned_matches = find_similar_segments(
        runs, bound.repeats, block.repeats, block.offsets, remaining, bound.rules
    )
    set_matches = [
        (
            idx,
            query_range.start,
            query_range.stop,
            candidate_range.start,
            candidate_range.stop,
        )
        for idx in np.flatnonzero(is_periodic)
        for query_range, candidate_range in match(
            query.tokens.tolist(), block.holders[idx].tokens.tolist()
        )
    ]
    return np.concatenate(
        [aligned_matches, np.array(set_matches, np.int64).reshape(-1, 5).T], 1
    )


def _verify_candidates(
    query: _Segment,
    probe: dict,
    block: _IndexedBlock,
    rules: "PassageRules",
    match: Matcher,
) -> Iterator[tuple]:
    """Verify a segment against earlier candidates that may remove more of it, except those a prior group handles."""
    probe_tokens = np.array(probe["sought"], np.int64)
    prior_tokens = np.array(probe["tried"], np.int64)
    bound = None
    for selected in block.turns(query, probe_tokens, prior_tokens):
        if bound is None:
            shared = np.frombuffer(probe["shared"], bool) & ~np.isin(
                query.tokens, prior_tokens
            )
            bound = MatchBound(query.tokens, rules)
            remaining = shared & np.frombuffer(probe["uncut"], bool)
        matches = _find_matches(query, bound, block, selected, remaining, match)
        while matches.size:
            remaining_cumsum = counts_to_offsets(remaining)
            matches = matches[
                :, remaining_cumsum[matches[2]] > remaining_cumsum[matches[1]]
            ]
            if not matches.size:
                break
            first = matches[0].min()
            candidate = block.holders[first]
            ranges = matches[1:, matches[0] == first]
            matches = matches[:, matches[0] != first]
            if np.isin(query.tokens[remaining], candidate.tokens).any():
                for low, high, candidate_low, candidate_high in ranges.T.tolist():
                    yield from (
                        query.span(range(low, high), True),
                        candidate.span(range(candidate_low, candidate_high), False),
                    )
                    remaining[low:high] = False
                if not bound.ends(shared, remaining).any():
                    return


def _search_blocks(
    batches: Iterator[pa.RecordBatch], rules: "PassageRules", match: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield the matching spans in each block. A block's candidates must arrive sorted and before its probes."""
    block_key = None
    candidates = {}
    block = None
    overlap = rules.shingle_words - 1
    for batch, texts, words in _tokenize_batches(batches):
        tokens = words.shingles(rules.shingle_words).view(np.int64)
        spans = set()
        for idx, row in enumerate(batch.drop_columns("text").to_pylist()):
            low = words.offsets[idx]
            high = words.offsets[idx + 1]
            shift = row["start"] - texts.offsets[idx]
            byte_offsets = (
                words.starts[low:high] + shift,
                words.ends[low + overlap : high] + shift,
            )
            segment = _Segment(
                (row["id_key"], row["text_key"]),
                tokens[low : high - overlap],
                *byte_offsets,
            )
            if block_key != (row["circle"], row["block"]):
                block_key = (row["circle"], row["block"])
                candidates = {}
                block = None
            if row["tried"] is None:
                candidates[segment.document, row["start"]] = segment
            elif candidates:
                block = block or _IndexedBlock(list(candidates.values()))
                spans.update(_verify_candidates(segment, row, block, rules, match))
        if spans:
            yield pa.record_batch(list(map(list, zip(*spans))), schema=_SPANS_SCHEMA)


def find_near_repeats(
    segments: DataFrame, rules: "PassageRules", match: Matcher
) -> DataFrame:
    """Return the byte ranges of UNCUT segments that ``match`` an earlier document (``removed``), and of their sources.

    Tokens are grouped by the min-hash of the segments that contain them (``circle``). Tokens that occur in mostly the
    same segments are therefore probed together, and related texts are shuffled once for the whole group.
    """
    chunks = segments.filter(F.col("kind").isin(HELD, UNCUT)).withColumn(
        "circle", F.hash(*_SEGMENT_KEY)
    )
    count_tokens = partial(
        _count_tokens, width=rules.shingle_words, buckets=estimate_num_buckets(segments)
    )
    partial_counts = chunks.select("lot", "kind", "text", "circle").mapInArrow(
        count_tokens, PARTIAL_COUNTS_SCHEMA
    )
    with_counts = prepend_counts(
        _filter_by_kind(segments, UNCUT, "uncut", "lot"), partial_counts
    )
    schema = "text binary, uncut binary, shared binary, circle int, sought array<long>, tried array<long>"
    probes = materialize(
        with_counts.mapInArrow(
            partial(_build_probes, rules=rules), f"{_SEGMENT_KEY_SCHEMA}, {schema}"
        )
    )

    candidates = _filter_by_kind(segments, HELD)
    candidate_tokens = _distinct_shingles(candidates, rules.shingle_words)
    probe_tokens = materialize(
        probes.select(F.explode("sought").alias("run"), "circle").distinct()
    )
    group_members = materialize(
        bloom_filtered_join(candidate_tokens, probe_tokens, ["run"])
        .drop("run")
        .distinct()
    )
    block_counts = materialize(
        group_members.groupBy("circle").agg(
            F.ceil(F.count("*") / BLOCK_HOLDERS).alias("blocks")
        )
    )
    join_block_counts = partial(
        lookup_join, lookup=block_counts, on="circle", how="inner", stored=True
    )
    assignments = materialize(
        join_block_counts(group_members).withColumn(
            "block", F.pmod(F.xxhash64(*_SEGMENT_KEY), "blocks")
        )
    )
    replicated_probes = join_block_counts(probes).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    blocks = bloom_filtered_join(candidates, assignments, _SEGMENT_KEY).unionByName(
        replicated_probes, allowMissingColumns=True
    )
    block_key = ["circle", "block"]
    blocks = blocks.repartition(*block_key).sortWithinPartitions(
        *block_key, F.col("tried").isNotNull(), *_SEGMENT_KEY
    )
    return blocks.mapInArrow(
        partial(_search_blocks, rules=rules, match=match),
        f"{_SEGMENT_KEY_SCHEMA}, end long, removed boolean",
    )
