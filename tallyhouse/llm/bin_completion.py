"""Bin packing by bin completion (Korf, 2002), with best-fit decreasing as the initial incumbent.

The search fills one bin at a time with the largest remaining item plus an undominated completion.
Using one bin fewer than the incumbent bounds the wasted space, and branches that exceed the bound
are pruned. Items of equal size are interchangeable, so only sizes and their counts are tracked.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]

_STEPS_PER_ITEM = 50
_MIN_STEPS = 50_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin that can fit it."""
    bins, open_bins = [], []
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


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound covers the total item size plus the space wasted even if small items could be split.
    """
    sorted_sizes = sorted(sizes)
    small_index = 0
    carry = 0
    waste = 0
    while small_index < len(sorted_sizes):
        free_space = capacity - sorted_sizes.pop()
        while (
            small_index < len(sorted_sizes) and sorted_sizes[small_index] <= free_space
        ):
            carry += sorted_sizes[small_index]
            small_index += 1
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack_bins(
    sizes: Sequence[int], capacity: int, max_steps: int | None = None
) -> Bins:
    """Pack items of sizes 1 to `capacity`. The result is optimal unless `max_steps` is reached.

    It is never worse than best-fit decreasing.
    """
    search = _BinCompletionSearch(
        sizes, capacity, max_steps or _MIN_STEPS + _STEPS_PER_ITEM * len(sizes)
    )
    return search.improve(
        best_fit_decreasing(sizes, capacity), lower_bound(sizes, capacity)
    )


class _BinCompletionSearch:
    """Depth-first search over bins that tracks the remaining unpacked items."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.total = sum(sizes)
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def improve(self, best: Bins, min_bins: int) -> Bins:
        """Improve `best` until it reaches `min_bins`, is proven optimal, or the step limit is hit."""
        path, branches, waste = [], [], 0
        while len(best) > min_bins and self.steps > 0:
            waste_budget = (len(best) - 1) * self.capacity - self.total - waste
            if len(branches) == len(path):
                branches.append(self._fillings(waste_budget))
            bin_items = next(branches[-1], None) if waste_budget >= 0 else None
            if bin_items is None:
                best = min(best, self._finished_by_best_fit(path), key=len)
                branches.pop()
                if not path:
                    break
                waste -= self.capacity - sum(path[-1])
                self._change(path.pop(), +1)
            elif self.capacity - sum(bin_items) <= waste_budget:
                self._change(bin_items, -1)
                path.append(bin_items)
                waste += self.capacity - sum(bin_items)
        return best

    def _finished_by_best_fit(self, path: Bins) -> Bins:
        remaining = list(self.counts.elements())
        self.steps -= len(remaining)
        return path + best_fit_decreasing(remaining, self.capacity)

    def _change(self, items: Iterable[int], delta: int) -> None:
        for size in items:
            self.counts[size] += delta
            if self.counts[size] == 0:
                del self.sizes[bisect_left(self.sizes, size)]
            elif self.counts[size] == delta:
                insort(self.sizes, size)

    def _fillings(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item, ordered by waste, then item count."""
        if not self.sizes:
            return
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        for waste in range(min(waste_budget, free_space) + 1):
            for count in range((free_space - waste) // self.sizes[0] + 1):
                for bin_items in self._extended(
                    [largest], free_space - waste, count, largest
                ):
                    if not self._is_dominated(bin_items, waste):
                        yield bin_items
                    if count == 1:
                        # A single item dominates every completion of equal or smaller total size.
                        return
                if self.steps <= 0:
                    return

    def _extended(
        self, bin_items: list[int], total: int, count: int, max_size: int
    ) -> Iterator[list[int]]:
        """Yield `bin_items` extended by `count` items summing to `total`, each at most `max_size`."""
        self.steps -= 1
        if count == 0:
            if total == 0:
                yield bin_items
            return
        low = -(-total // count)
        high = min(max_size, total - (count - 1) * self.sizes[0])
        for size in self.sizes[
            bisect_left(self.sizes, low) : bisect_right(self.sizes, high)
        ]:
            if self.steps <= 0 or (count == 2 and not self.counts.get(total - size)):
                continue
            for copies in range(
                min(self.counts[size] - bin_items.count(size), count), 0, -1
            ):
                extended = bin_items + [size] * copies
                yield from self._extended(
                    extended, total - size * copies, count - copies, size - 1
                )

    def _is_dominated(self, bin_items: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added or replace a subset of the completion."""
        item_sizes, subset_sums = set(), set()
        for size in bin_items[1:]:
            subset_sums |= {subtotal + size for subtotal in item_sizes | subset_sums}
            item_sizes.add(size)
        ranges = [(1, waste), *((size + 1, size + waste) for size in item_sizes)]
        ranges += [(subtotal, subtotal + waste) for subtotal in subset_sums]
        return any(
            self.counts[size] > bin_items.count(size)
            for low, high in ranges
            for size in self.sizes[
                bisect_left(self.sizes, low) : bisect_right(self.sizes, high)
            ]
        )
