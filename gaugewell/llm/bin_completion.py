"""Bin packing by bin completion, a branch-and-bound search over whole bins.

See Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Best-fit decreasing provides the
initial solution. The search then starts each bin with the largest remaining item, tries its
undominated completions, and backtracks when too much space is wasted to beat the best solution.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bins = list[list[int]]

# Completions that waste at most this much space get the same priority as exact fits.
_TIGHT_FIT_WASTE = 1


def pack_sizes(sizes: Sequence[int], capacity: int, effort: int) -> Bins:
    """Pack the positive `sizes` into the fewest bins, within a budget of `effort` search steps.

    If the budget runs out, return the best packing found, which is never worse than `best_fit`.
    """
    best_bins = best_fit(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(best_bins) > lower_bound:
        state = _SearchState(sizes, effort)
        improved_bins = _search_packing(
            state, capacity, (len(best_bins) - 1) * capacity - sum(sizes)
        )
        if improved_bins is None:
            break
        best_bins, effort = improved_bins, state.effort
    return best_bins


def best_fit(sizes: Iterable[int], capacity: int) -> Bins:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits in."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Compute a lower bound on the bin count, including unavoidable waste beside large items."""
    sorted_sizes = sorted(sizes)
    waste = carry = small_index = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        while sorted_sizes[small_index] <= capacity - size:
            carry += sorted_sizes[small_index]
            small_index += 1
        filled = min(carry, capacity - size)
        carry -= filled
        waste += capacity - size - filled
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _SearchState:
    """Tracks the unpacked items and the remaining search step budget."""

    def __init__(self, sizes: Iterable[int], effort: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.effort = effort

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1


def _search_packing(state: _SearchState, capacity: int, max_waste: int) -> Bins | None:
    """Find a packing within `max_waste`; return None if none exists or the step budget runs out.

    Each level stores a count of completions tried instead of an iterator, to limit memory use.
    """
    stack: list[tuple[list[int], int]] = []
    num_tried = 0
    while state.sizes:
        largest = state.sizes[-1]
        state.take([largest])
        completions = _iter_completions(state, capacity - largest, max_waste)
        completion = next(islice(completions, num_tried, None), None)
        if completion is not None:
            state.take(completion)
            stack.append(([largest, *completion], num_tried + 1))
            max_waste -= capacity - largest - sum(completion)
            num_tried = 0
        elif stack and state.effort > 0:
            items, num_tried = stack.pop()
            state.put_back([largest, *items])
            max_waste += capacity - sum(items)
        else:
            return None
    return [items for items, _ in stack]


def _iter_completions(
    state: _SearchState, free_space: int, max_waste: int
) -> Iterator[list[int]]:
    """Iterate over the undominated completions that fill `free_space` to within `max_waste`."""
    if state.counts[free_space]:
        return iter([[free_space]])
    subsets = _iter_feasible_subsets(state, free_space, max(free_space - max_waste, 0))
    return (
        items
        for items in subsets
        if not _is_dominated(state, items, free_space - sum(items))
    )


def _iter_feasible_subsets(
    state: _SearchState, max_sum: int, min_sum: int
) -> Iterator[list[int]]:
    """Yield subsets with sums in [`min_sum`, `max_sum`]: tight fits, then by increasing waste.

    Tight fits are yielded in descending order of their smallest item. This saves small items for
    filling gaps in later bins.
    """
    sizes = state.sizes[: bisect_right(state.sizes, max_sum)][::-1]
    min_tight_sum = max(max_sum - _TIGHT_FIT_WASTE, min_sum, 1)
    # Bit s of sum_bitsets[i] is set if items of the i largest sizes can sum to s.
    sum_bitsets, mask = [1], (2 << max_sum) - 1
    for size in sizes:
        state.effort -= 1
        reachable_sums = sum_bitsets[-1]
        for count in range(1, min(state.counts[size], max_sum // size) + 1):
            shifted_sums = (sum_bitsets[-1] << count * size) & mask
            reachable_sums |= shifted_sums
            for total in range(shifted_sums.bit_length() - 1, min_tight_sum - 1, -1):
                yield from _iter_subsets_with_sum(
                    state, sizes, sum_bitsets, [size] * count, total
                )
        sum_bitsets.append(reachable_sums)
    for total in range(
        min(min_tight_sum, sum_bitsets[-1].bit_length()) - 1, min_sum - 1, -1
    ):
        yield from _iter_subsets_with_sum(state, sizes, sum_bitsets, [], total)


def _iter_subsets_with_sum(
    state: _SearchState,
    sizes: list[int],
    sum_bitsets: list[int],
    selected: list[int],
    target: int,
) -> Iterator[list[int]]:
    """Yield extensions of `selected` that sum to `target`, using sizes covered by `sum_bitsets`."""
    stack = [(selected, target - sum(selected), len(sum_bitsets) - 1)]
    while stack and state.effort > 0:
        state.effort -= 1
        items, remaining, num_sizes = stack.pop()
        if not remaining:
            yield items
        elif remaining > 0 and sum_bitsets[num_sizes] >> remaining & 1:
            size = sizes[num_sizes - 1]
            for count in range(min(state.counts[size], remaining // size), -1, -1):
                stack.append(
                    (items + [size] * count, remaining - count * size, num_sizes - 1)
                )


def _is_dominated(state: _SearchState, items: list[int], waste: int) -> bool:
    """Check whether an unused item fits alongside `items` or can replace some without added waste."""
    single_item_sums: set[int] = set()
    multi_item_sums: set[int] = set()
    for size in items:
        multi_item_sums |= {
            total + size for total in single_item_sums | multi_item_sums
        }
        single_item_sums.add(size)
    for total in {0} | single_item_sums | multi_item_sums:
        state.effort -= 1
        start = bisect_left(state.sizes, total + (total not in multi_item_sums))
        candidates = state.sizes[start : bisect_right(state.sizes, total + waste)]
        if any(state.counts[size] > items.count(size) for size in candidates):
            return True
    return False
