"""Bin packing for a bounded group of items, using bin completion (Korf, 2002 and 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
with the largest remaining item. It tries only undominated completions, lowest waste first, and prunes a branch as
soon as its waste rules out using fewer bins than the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size,))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Free space in a bin holding an item larger than half the capacity counts as waste unless small items can fill it.
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = fitting_total = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            fitting_total += small_sizes.pop()
        waste += max(free_space - fitting_total, 0)
        fitting_total = max(fitting_total - free_space, 0)
    return (sum(sizes) + waste + capacity - 1) // capacity


class _SearchState:
    """The sizes of the unpacked items, in ascending order, and the remaining search step budget."""

    def __init__(self, sizes: Sequence[int], steps: int):
        self.sizes = sorted(sizes)
        self.total = sum(sizes)
        self.steps = steps

    def _fillings(
        self, free_space: int, min_total: int, max_total: int
    ) -> Iterator[list[int]]:
        """Yield subsets that sum to between ``min_total`` and ``max_total`` and leave no space for a smaller item."""
        sizes, selected_indices, total = self.sizes, [], 0
        position = bisect_right(sizes, free_space) - 1
        if position < 0 and min_total <= 0:
            yield []
        while self.steps > 0:
            self.steps -= 1
            if position >= 0 and total + sizes[position] * (position + 1) >= min_total:
                selected_indices.append(position)
                total += sizes[position]
                position = bisect_right(sizes, free_space - total, 0, position) - 1
                if position < 0 and min_total <= total <= max_total:
                    yield [sizes[index] for index in reversed(selected_indices)]
            elif selected_indices:
                last_index = selected_indices.pop()
                total -= sizes[last_index]
                position = bisect_left(sizes, sizes[last_index], 0, last_index) - 1
            else:
                return

    def _dominated(self, subset: list[int], waste: int) -> bool:
        """Return whether an item excluded from the subset could replace one smaller item, or several, and still fit."""

        def has_excluded_item(low: int, high: int) -> bool:
            num_included = bisect_right(subset, high) - bisect_left(subset, low)
            return (
                bisect_right(self.sizes, high) - bisect_left(self.sizes, low)
                > num_included
            )

        subset_sums: set[int] = set()
        for size in subset:
            self.steps -= len(subset_sums)
            new_sums = {total + size for total in subset_sums}
            if has_excluded_item(size + 1, size + waste) or any(
                has_excluded_item(total, total + waste) for total in new_sums
            ):
                return True
            subset_sums |= new_sums | {size}
        return False

    def completions(self, capacity: int, allowance: int) -> Iterator[list[int]]:
        """Yield bins that contain the largest item and waste at most ``allowance``.

        The items in each yielded bin are removed from the search state until the generator resumes.
        """
        largest = self.sizes.pop()
        free_space, min_waste = capacity - largest, 0
        while min_waste <= min(allowance, free_space):
            max_waste = min(2 * min_waste, allowance)
            for subset in self._fillings(
                free_space, free_space - max_waste, free_space - min_waste
            ):
                if self._dominated(subset, free_space - sum(subset)):
                    continue
                for size in subset:
                    del self.sizes[bisect_right(self.sizes, size) - 1]
                self.total -= largest + sum(subset)
                yield [largest, *reversed(subset)]
                self.total += largest + sum(subset)
                for size in subset:
                    insort(self.sizes, size)
            min_waste = max_waste + 1
        self.sizes.append(largest)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, steps: int
) -> list[list[int]]:
    """Pack all items into bins. The result is never worse than best fit, and is optimal unless ``steps`` is exhausted."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    best_bins, lower_bound = best_fit_decreasing(sizes, capacity), min_bins_lower_bound(
        sizes, capacity
    )
    state, bins = _SearchState(sizes, steps), []

    def branch() -> Iterator[list[int]]:
        return state.completions(
            capacity,
            allowance=(len(best_bins) - 1 - len(bins)) * capacity - state.total,
        )

    branches = [branch()]
    while branches and len(best_bins) > lower_bound and state.steps > 0:
        del bins[len(branches) - 1 :]
        completed_bin = next(branches[-1], None)
        if completed_bin is None:
            branches.pop()
            continue
        bins.append(completed_bin)
        if state.sizes:
            branches.append(branch())
        elif len(bins) < len(best_bins):
            best_bins = list(bins)
    return best_bins
