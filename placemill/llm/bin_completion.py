"""Bin packing with the bin completion algorithm, run within a task.

The search fills one bin at a time, starting with the largest remaining item, and branches over its
undominated completions, fullest first. Best-fit decreasing provides the initial incumbent. A branch
is pruned as soon as its wasted space exceeds the slack of a packing with one fewer bin.

See R. Korf, "A New Algorithm for Optimal Bin Packing", AAAI 2002.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np

Bin = Sequence[int]

# Approximate cost, in search steps, of computing the reachable subset sums of the inventory.
_SUBSET_SUM_STEPS = 20


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin that can hold it."""
    bins = []
    bins_by_space = [[] for _ in range(capacity + 1)]
    space_mask = 0
    for size in sorted(sizes, reverse=True):
        # Bit r of ``space_mask`` is set while some bin has free space r.
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_space[free_space].pop()
            space_mask ^= (not bins_by_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        bins_by_space[free_space - size].append(items)
        space_mask |= 1 << (free_space - size)
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total size plus waste forced by large items."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    free_space = (counts[::-1] * size)[: (capacity + 1) // 2]
    waste = np.cumsum(free_space - (counts * size)[: len(free_space)]).max()
    return int(-(-(counts @ size + waste) // capacity))


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return an optimal packing, or the best one found within ``max_steps`` search steps.

    Sizes must be from 1 to ``capacity``. All items are always packed, and the result never uses
    more bins than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    min_bins = lower_bound(sizes, capacity) if sizes else 0
    inventory = _ItemInventory(sizes, capacity, max_steps)
    # Search stack of (untried completions for a bin, total waste of the preceding bins).
    stack = [(inventory.completions((len(best) - 1) * capacity - total_size), 0)]
    bins: list[Bin] = []
    while stack and len(best) > min_bins and inventory.steps_left > 0:
        completions, waste = stack[-1]
        del bins[len(stack) - 1 :]
        if (items := next(completions, None)) is None:
            stack.pop()
            continue
        bins.append(items)
        waste += capacity - sum(items)
        slack = (len(best) - 1) * capacity - total_size - waste
        if slack >= 0 and inventory.present:
            stack.append((inventory.completions(slack), waste))
        elif slack >= 0:
            best = list(bins)
    return best


class _ItemInventory:
    """Unpacked items, counted by size to avoid branching on items of equal size.

    Items yielded by a generator stay removed from the inventory until that generator is resumed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0  # bit s is set while an item of size s remains
        self._remainders_of = 0, 1 << capacity
        for size in sizes:
            self._put_back(size)

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in ascending order of waste."""
        largest = _highest_set_bit(self.present, self.capacity)
        remainders = self._remainders()
        self._take(largest)
        free_space = self.capacity - largest
        for waste in range(min(free_space, max_waste) + 1):
            for subset in self._fillings(
                free_space - waste, largest, waste, 0, remainders
            ):
                if not _highest_set_bit(self.present, waste):
                    yield largest, *subset
        self._put_back(largest)

    def _fillings(
        self, target: int, max_size: int, waste: int, subset_sums: int, remainders: int
    ) -> Iterator[Bin]:
        """Yield undominated subsets that sum to ``target``, as descending sizes up to ``max_size``.

        A subset is dominated if one unpacked item could replace a smaller item in it, or several
        items whose total is no larger. ``subset_sums`` is a bitmask of the sums of earlier items.
        """
        if target == 0:
            yield ()
        self.steps_left -= 1
        smallest = (self.present & -self.present).bit_length() - 1
        # Only try sizes that leave a remainder reachable from the inventory.
        candidates = self.present & remainders >> (self.capacity - target)
        size = _highest_set_bit(candidates, max_size)
        while size * (target // smallest) >= max(target, 1) and self.steps_left > 0:
            # Subset sums after each additional item of this size, until the subset is dominated.
            sums_by_count = [subset_sums]
            while self.counts[size] and len(sums_by_count) * size <= target:
                self.steps_left -= 1
                dominating = _dilate_bits(sums_by_count[-1] << size, waste) | (
                    (1 << waste) - 1
                ) << (size + 1)
                if dominating & self.present:
                    break
                self._take(size)
                sums_by_count.append(
                    sums_by_count[-1] | (sums_by_count[-1] | 1) << size
                )
            for count in range(len(sums_by_count) - 1, 0, -1):
                remaining = target - count * size
                for rest in self._fillings(
                    remaining, size - 1, waste, sums_by_count[count], remainders
                ):
                    yield *[size] * count, *rest
                self._put_back(size)
            size = _highest_set_bit(candidates, size - 1)

    def _remainders(self) -> int:
        """Return a bitmask with bit ``capacity - s`` set if the remaining sizes can sum to ``s``.

        Assumes an unlimited supply of each size.
        """
        if self._remainders_of[0] != self.present:
            self.steps_left -= _SUBSET_SUM_STEPS
            remainders = 1 << self.capacity
            for size in compress(range(self.capacity + 1), self.counts):
                if not remainders >> (self.capacity - size) & 1:
                    for exponent in range((self.capacity // size).bit_length()):
                        remainders |= remainders >> (size << exponent)
            self._remainders_of = self.present, remainders
        return self._remainders_of[1]

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        self.present ^= (not self.counts[size]) << size

    def _put_back(self, size: int) -> None:
        self.counts[size] += 1
        self.present |= 1 << size


def _highest_set_bit(bits: int, limit: int) -> int:
    """Return the index of the highest set bit at or below ``limit``, or 0 if there is none."""
    return (bits & ((2 << limit) - 1) | 1).bit_length() - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Return ``bits`` with the ``width`` bits above each set bit also set."""
    while bits and width:
        shift = (width + 1) // 2
        bits, width = bits | bits << shift, width - shift
    return bits
