"""Sequence packing by bin completion (Korf, 2002) on a length histogram, with best-fit decreasing as the incumbent.

``counts[n]`` is the number of items of length n, and the capacity is ``len(counts) - 1``. A plan is a list of
(bin pattern, bin count) pairs, so its size and the search cost depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

# Depth interval at which the search completes its partial plan with best fit to try to improve the incumbent.
LEVELS_PER_INCUMBENT = 32


def count_bins(plan: PackingPlan) -> int:
    return sum(n_bins for _, n_bins in plan)


def best_fit_decreasing(counts: Sequence[int]) -> PackingPlan:
    """Pack items with best-fit decreasing, processing all bins with the same pattern in one step."""
    capacity = len(counts) - 1
    bins: dict[int, PackingPlan] = {capacity: [((), sum(counts))]}
    residuals = [capacity]

    def add_bins(residual: int, pattern: BinPattern, n_bins: int) -> None:
        if n_bins:
            if not bins.setdefault(residual, []):
                insort(residuals, residual)
            bins[residual].append((pattern, n_bins))

    for length in range(capacity, 0, -1):
        n_unpacked = counts[length]
        while n_unpacked:
            residual = residuals[bisect_left(residuals, length)]
            pattern, n_bins = bins[residual].pop()
            if not bins[residual]:
                residuals.remove(residual)
            items_per_bin = min(residual // length, n_unpacked)
            bins_used = min(n_bins, n_unpacked // items_per_bin)
            add_bins(residual, pattern, n_bins - bins_used)
            add_bins(
                residual - items_per_bin * length,
                pattern + (length,) * items_per_bin,
                bins_used,
            )
            n_unpacked -= bins_used * items_per_bin
    return [
        (pattern, n_bins)
        for residual in residuals
        for pattern, n_bins in bins[residual]
        if pattern
    ]


def waste_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on waste: the space left by items over half a bin that smaller items cannot fill."""
    capacity = len(counts) - 1
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (counts[residual] - counts[capacity - residual])
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


def bin_count_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on the number of bins in any packing."""
    return -(
        -(
            sum(length * count for length, count in enumerate(counts))
            + waste_lower_bound(counts)
        )
        // (len(counts) - 1)
    )


def _reachable_sums(counts: Sequence[int], residual: int) -> list[int]:
    """Return, for each length up to ``residual``, a bitset of the subset sums of items up to that length."""
    sums, mask = [1], (2 << residual) - 1
    for length in range(1, residual + 1):
        reachable = sums[-1]
        copies = min(counts[length], residual // length)
        step = 1
        while copies and reachable != mask:
            step = min(step, copies)
            reachable |= (reachable << step * length) & mask
            copies, step = copies - step, 2 * step
        sums.append(reachable)
    return sums


def _subsets(
    counts: Sequence[int], sums: list[int], total: int, max_length: int
) -> Iterator[BinPattern]:
    """Yield every subset of items up to ``max_length`` that sums to ``total``, those with longer items first."""
    if not total:
        yield ()
    for length in range(min(total, max_length), 0, -1):
        if not sums[length] >> total & 1:
            return
        for copies in range(min(counts[length], total // length), 0, -1):
            remainder = total - copies * length
            if sums[length - 1] >> remainder & 1:
                yield from (
                    (length,) * copies + tail
                    for tail in _subsets(counts, sums, remainder, length - 1)
                )


def _completions(
    counts: Sequence[int], sums: list[int], total: int, max_length: int
) -> Iterator[BinPattern]:
    """Yield ``_subsets`` reordered to conserve scarce short items: one item, pairs by availability, then the rest."""
    if 0 < total <= max_length and counts[total]:
        yield (total,)
    pairs = [
        (total - short, short)
        for short in range(max(1, total - max_length), total // 2 + 1)
    ]
    pair_counts = {
        (long, short): min(counts[long], counts[short] // (1 + (long == short)))
        for long, short in pairs
    }
    yield from sorted(filter(pair_counts.get, pairs), key=pair_counts.get, reverse=True)
    yield from (
        subset
        for subset in _subsets(counts, sums, total, max_length)
        if len(subset) not in (1, 2)
    )


def is_dominated(subset: BinPattern, waste: int, counts: Sequence[int]) -> bool:
    """Check whether an excluded item could be added to the subset, or replace a shorter item, a pair or all items."""
    used = Counter(subset)
    pair_items = [
        length for length, copies in used.items() for _ in range(min(copies, 2))
    ]
    sums = {sum(pair) for pair in combinations(pair_items, 2)} | (
        {sum(subset)} if len(subset) > 2 else set()
    )
    swap_ranges = [(length + 1, length + waste) for length in (0, *used)] + [
        (total, total + waste) for total in sums
    ]
    return any(
        counts[length] > used[length]
        for low, high in swap_ranges
        for length in range(low, high + 1)
    )


class _BinCompletionSearch:
    """Depth-first search over the completions of the bin that contains the largest remaining item."""

    def __init__(self, counts: Sequence[int], max_fillings: int):
        self.left = list(counts)
        self.capacity = len(counts) - 1
        self.volume = sum(length * count for length, count in enumerate(counts))
        self.effort = max_fillings
        self.path: PackingPlan = []
        self.waste = 0
        self.best = best_fit_decreasing(counts)
        self.best_bins = count_bins(self.best)

    def slack(self) -> int:
        """Return how much more capacity the current path can waste and still use one bin fewer than the incumbent."""
        return (self.best_bins - 1) * self.capacity - self.volume - self.waste

    def branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns, fullest first. Each is tried with its maximum bin count, then with one bin."""
        remaining = self.left.copy()
        largest = next(
            length for length in range(self.capacity, 0, -1) if remaining[length]
        )
        remaining[largest] -= 1
        residual = self.capacity - largest
        sums = _reachable_sums(remaining, residual)
        for waste in range(residual + 1):
            for completion in _completions(remaining, sums, residual - waste, largest):
                self.effort -= 1
                if waste > self.slack() or self.effort < 0:
                    return
                if not is_dominated(completion, waste, remaining):
                    pattern = (largest, *completion)
                    max_bins = min(
                        self.left[length] // copies
                        for length, copies in Counter(pattern).items()
                    )
                    yield from (
                        (pattern, n_bins) for n_bins in dict.fromkeys([max_bins, 1])
                    )

    def pack(self, pattern: BinPattern, n_bins: int) -> None:
        self.waste += n_bins * (self.capacity - sum(pattern))
        for length in pattern:
            self.left[length] -= n_bins

    def offer_incumbent(self) -> None:
        plan = self.path + best_fit_decreasing(self.left)
        if count_bins(plan) < self.best_bins:
            self.best, self.best_bins = plan, count_bins(plan)

    def run(self) -> PackingPlan:
        lower_bound = bin_count_lower_bound(self.left)
        last_checked_depth = 0
        stack = [self.branches()]
        while stack and self.best_bins > lower_bound and self.effort >= 0:
            if len(self.path) == len(stack):
                pattern, n_bins = self.path.pop()
                self.pack(pattern, -n_bins)
            if (branch := next(stack[-1], None)) is None:
                stack.pop()
                continue
            self.path.append(branch)
            self.pack(*branch)
            if (
                not any(self.left)
                or len(self.path) >= last_checked_depth + LEVELS_PER_INCUMBENT
            ):
                last_checked_depth = len(self.path)
                self.offer_incumbent()
            if any(self.left) and waste_lower_bound(self.left) <= self.slack():
                stack.append(self.branches())
        return self.best


def plan_bins(counts: Sequence[int], max_fillings: int) -> PackingPlan:
    """Return the best plan found by trying up to ``max_fillings`` patterns: always complete, never worse than best fit.

    The plan is optimal if it meets ``bin_count_lower_bound`` or the search finishes within its budget.
    """
    return _BinCompletionSearch(counts, max_fillings).run()
