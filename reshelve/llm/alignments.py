"""Verify one query text against many candidates at once, equivalent to ``passages.matching_parts`` on each pair.

Near-duplicates share a few long runs of tokens. Trimming, scoring and splitting a pair needs only those runs, so the
cost scales with the number of edits rather than the text length, and each step is vectorized across all pairs.
"""

from typing import TYPE_CHECKING

import numpy as np

from reshelve.llm.arrays import expand_counts, counts_to_offsets, run_start_mask

if TYPE_CHECKING:
    from reshelve.llm.passages import PassageRules

# Larger than any distance between two token positions.
_POSITION_SENTINEL = 1 << 31


class Repeats:
    """Index of repeated tokens.

    ``earlier`` and ``later`` hold the positions of consecutive occurrences of a token. ``back`` holds the distance
    from every position to the previous occurrence of its token.
    """

    def __init__(self, order: np.ndarray, is_first: np.ndarray):
        """Build the index from positions sorted by (token, position) and a mask of each token's first entry."""
        repeat_idx = np.flatnonzero(~is_first)
        self.back = np.full(len(order), _POSITION_SENTINEL)
        self.back[order[repeat_idx]] = order[repeat_idx] - order[repeat_idx - 1]
        self.later = np.sort(order[repeat_idx])
        self.earlier = self.later - self.back[self.later]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "Repeats":
        order = np.argsort(tokens, kind="stable")
        return cls(order, run_start_mask(tokens[order]))

    def distinct(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Count the distinct tokens in each range [low, high)."""
        if not len(self.later):
            return high - low
        first = np.searchsorted(self.later, low)
        group, offset = expand_counts(np.searchsorted(self.later, high) - first)
        return (
            high
            - low
            - np.bincount(
                group[self.earlier[first[group] + offset] >= low[group]],
                minlength=len(low),
            )
        )


def find_common_runs(
    q_pos: np.ndarray,
    c_pos: np.ndarray,
    doc: np.ndarray,
    query: Repeats,
    cands: Repeats,
) -> np.ndarray:
    """Merge all pairs of query and candidate positions (``q_pos``, ``c_pos``) with equal tokens into runs.

    The result's rows are candidate index, query start, candidate start and length. ``doc`` maps each candidate position
    to its candidate index. A run ends where the distance to a token's previous occurrence changes.
    """
    keys = np.sort(((c_pos - q_pos) << 32) + q_pos)
    q_pos = keys & 0xFFFFFFFF
    c_pos = (keys >> 32) + q_pos
    starts = np.flatnonzero(
        run_start_mask(
            keys - np.arange(len(keys)),
            doc[c_pos],
            query.back[q_pos],
            cands.back[c_pos],
        )
    )
    return np.array(
        [
            doc[c_pos[starts]],
            q_pos[starts],
            c_pos[starts],
            np.diff(starts, append=len(keys)),
        ]
    )


class _AlignmentSide:
    """One side of an alignment: the span [``low``, ``high``) of each segment's runs, and the gaps between them."""

    def __init__(
        self,
        segment: np.ndarray,
        first_run: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        base = segment << 32
        order = np.argsort(base + starts, kind="stable")
        self._part = segment
        self._heads = first_run
        self._starts = starts[order]
        self._reach = np.maximum.accumulate(base + self._starts + lengths[order]) - base
        self.low, self.high = self._starts[first_run], np.maximum.reduceat(
            self._reach, first_run
        )

    def widest_gap(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and end position of each segment's widest gap. Ties go to the most central gap."""
        width = np.zeros_like(self._starts)
        width[1:] = self._starts[1:] - self._reach[:-1]
        width[self._heads] = 0
        midpoint_distance = np.abs(
            self._starts - ((self.low + self.high - 1) >> 1)[self._part]
        )
        score = np.where(width > 0, (width << 32) - midpoint_distance, 0)
        best_score = np.maximum.reduceat(score, self._heads)
        return best_score, np.maximum.reduceat(
            self._starts * (score == best_score[self._part]), self._heads
        )


def find_similar_segments(
    runs: np.ndarray,
    query: Repeats,
    cands: Repeats,
    offsets: np.ndarray,
    query_mask: np.ndarray,
    rules: "PassageRules",
) -> np.ndarray:
    """Find the matching segments that contain a token selected by ``query_mask``.

    The result's rows are the candidate index, then the low and high bounds in the query and in the candidate.
    Candidate texts start at ``offsets``, and their positions in the result are relative to those offsets.
    """
    matches = [np.empty((5, 0), np.int64)]
    mask_cumsum = counts_to_offsets(query_mask)
    segment = runs[0]
    while len(segment):
        order = np.argsort((segment << 32) + runs[1], kind="stable")
        doc, q_pos, c_pos, length = runs = runs.take(order, 1)
        is_first = run_start_mask(segment[order])
        segment = is_first.cumsum() - 1
        first = is_first.nonzero()[0]
        q_side = _AlignmentSide(segment, first, q_pos, length)
        c_side = _AlignmentSide(segment, first, c_pos, length)
        # Count a shared token only at its first occurrence within the segment on both sides.
        n_new = np.minimum(
            q_side.low[segment] + query.back[q_pos] - q_pos,
            c_side.low[segment] + cands.back[c_pos] - c_pos,
        )
        intersection = np.add.reduceat(np.maximum(np.minimum(n_new, length), 0), first)
        union = (
            query.distinct(q_side.low, q_side.high)
            + cands.distinct(c_side.low, c_side.high)
            - intersection
        )
        is_eligible = (
            np.minimum(q_side.high - q_side.low, c_side.high - c_side.low)
            >= rules.min_tokens
        )
        is_eligible &= mask_cumsum[q_side.high] > mask_cumsum[q_side.low]
        is_similar = 100 * intersection >= rules.min_percent * union
        c_offset = offsets[doc[first]]
        spans = np.array(
            [
                doc[first],
                q_side.low,
                q_side.high,
                c_side.low - c_offset,
                c_side.high - c_offset,
            ]
        )
        matches.append(spans[:, is_eligible & is_similar])
        needs_split = (is_eligible & ~is_similar)[segment]
        if not needs_split.any():
            break
        (q_score, q_gap_end), (c_score, c_gap_end) = (
            q_side.widest_gap(),
            c_side.widest_gap(),
        )
        split_on_query = (q_score > c_score) | (
            (q_score == c_score) & (q_gap_end >= c_gap_end - c_offset)
        )
        is_after_gap = np.where(
            split_on_query[segment],
            q_pos >= q_gap_end[segment],
            c_pos >= c_gap_end[segment],
        )
        segment = (2 * segment + is_after_gap)[needs_split]
        runs = runs.compress(needs_split, 1)
    return np.concatenate(matches, 1)
