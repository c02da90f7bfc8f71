"""Bin packing by bin completion (Korf 2002): branch and bound over whole bins instead of single items.

Best-fit decreasing provides the initial incumbent. The search then completes one bin at a time, starting from the
largest remaining item. It tries only undominated completions, and prunes a branch once its wasted space rules out
a packing with fewer bins than the incumbent.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Packing = list[list[int]]

_BURST_STEPS = 400


def pack(lengths: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Pack ``lengths`` into bins. Each length must be between 1 and ``capacity``.

    The packing is optimal if the search finishes within ``max_steps``. Otherwise it is the best one found, which is
    never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Packing:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins: Packing = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total length plus the space that small items cannot fill."""
    sorted_lengths = sorted(lengths)
    low = 0
    high = len(sorted_lengths)
    waste = 0
    carry = 0
    while low < high:
        high -= 1
        free_space = capacity - sorted_lengths[high]
        while low < high and sorted_lengths[low] <= free_space:
            carry += sorted_lengths[low]
            low += 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


class _RemainingItems:
    """Multiset of unpacked items. Bit n of ``lengths`` is set if an item of length n remains."""

    def __init__(self, lengths: Iterable[int]):
        self._counts = Counter(lengths)
        self.lengths = sum(1 << length for length in self._counts)

    def longest(self, limit: int) -> int:
        """Return the largest remaining length that is at most ``limit``, or 0 if there is none."""
        return (self.lengths & ((2 << limit) - 1) | 1).bit_length() - 1

    def take(self, *lengths: int) -> None:
        for length in lengths:
            self._counts[length] -= 1
            if not self._counts[length]:
                self.lengths ^= 1 << length

    def put_back(self, *lengths: int) -> None:
        for length in lengths:
            self._counts[length] += 1
            self.lengths |= 1 << length

    def can_improve(self, items: Sequence[int], free_space: int) -> bool:
        """Check whether a completion is dominated: a remaining item can be added to it or replace some of its items.

        A replacement must be strictly longer than a single item, or at least as long as the sum of several.
        """
        item_bits = sum_bits = 0
        for length in items:
            sum_bits |= (item_bits | sum_bits) << length
            item_bits |= 1 << length
        return bool(
            self.lengths
            & (
                _dilate_bits(sum_bits, free_space + 1)
                | _dilate_bits((item_bits | 1) << 1, free_space)
            )
        )


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps
        self._total = sum(lengths)
        self._stock = _RemainingItems(lengths)
        self._incumbent = best_fit_decreasing(lengths, capacity)
        self._fewest_bins = lower_bound(lengths, capacity)

    def run(self) -> Packing:
        bins: Packing = []
        branches, waste = [self._fillings(0)], 0
        while (
            branches
            and self._steps_left > 0
            and len(self._incumbent) > self._fewest_bins
        ):
            if len(bins) == len(branches):
                waste -= self._capacity - sum(bins[-1])
                self._stock.put_back(*bins.pop())
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
                continue
            bins.append(completion)
            waste += self._capacity - sum(completion)
            self._stock.take(*completion)
            if self._stock.lengths:
                branches.append(self._fillings(waste))
            else:
                self._incumbent = list(bins)
        return self._incumbent

    def _affordable(self, waste: int) -> bool:
        return self._total + waste <= (len(self._incumbent) - 1) * self._capacity

    def _fillings(self, waste: int) -> Iterator[list[int]]:
        """Yield undominated completions that contain the longest remaining item and could beat the incumbent.

        ``waste`` is the unused space in the preceding bins. There can be many completions, so they are generated
        in bursts that end early on a perfect fit, and each burst is yielded fullest first. The remaining items
        are restored before every yield.
        """
        remaining = self._stock
        items = [remaining.longest(self._capacity)]
        free_space = self._capacity - items[0]
        limit = items[0]
        extended = True
        while items and self._steps_left > 0 and self._affordable(waste):
            candidates, burst_end = [], self._steps_left - _BURST_STEPS
            remaining.take(*items)
            while items and self._steps_left > burst_end:
                self._steps_left -= 1
                if length := remaining.longest(min(free_space, limit)):
                    remaining.take(length)
                    items.append(length)
                    free_space = free_space - length
                    limit = length
                    extended = True
                    continue
                if (
                    extended
                    and self._affordable(waste + free_space)
                    and not remaining.can_improve(items[1:], free_space)
                ):
                    candidates.append((free_space, list(items)))
                    if not free_space:
                        burst_end = self._steps_left
                length = items.pop()
                remaining.put_back(length)
                free_space = free_space + length
                limit = length - 1
                extended = False
            remaining.put_back(*items)
            candidates.sort(key=lambda candidate: candidate[0])
            yield from (
                completion
                for bin_waste, completion in candidates
                if self._affordable(waste + bin_waste)
            )


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits, towards the most significant bit."""
    run_length = 1
    while run_length < width:
        shift = min(run_length, width - run_length)
        bits |= bits << shift
        run_length += shift
    return bits if width else 0
