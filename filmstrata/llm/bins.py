"""Bin packing within one task: best-fit decreasing, followed by swap-based local search.

The search increases the sum of squared bin loads. Every swap that moves weight from an emptier bin
to a fuller one improves this objective, and bins that become empty are dropped.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import cached_property
from itertools import combinations


class _Bin:
    """A bin of items, with bitsets of the single-item and pair sizes available for a swap."""

    def __init__(self, items: list[int], sizes: Sequence[int]):
        self.items, self._sizes = items, sizes
        self.fill = self.singles = self.doubles = 0
        for item in items:
            self.fill += sizes[item]
            self.doubles |= self.singles << sizes[item]
            self.singles |= 1 << sizes[item]
        self.either = self.singles | self.doubles

    @cached_property
    def offers(self) -> dict[int, tuple[int, ...]]:
        """Map each total size of up to two items to the smallest subset with that total."""
        sizes = self._sizes
        pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(self.items, 2)}
        return pairs | {sizes[item]: (item,) for item in self.items} | {0: ()}

    def exchanged(self, removed: tuple[int, ...], added: tuple[int, ...]) -> "_Bin":
        return _Bin(
            [*(item for item in self.items if item not in removed), *added], self._sizes
        )


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of size 1 to `capacity` into few bins of item indices, fullest bin first."""
    return improve_packing(best_fit(sizes, capacity), sizes, capacity)


def best_fit(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        position = bisect_left(open_bins, (sizes[item], 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def improve_packing(
    packing: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply moves and one-for-one or two-for-one swaps between underfull bins until convergence."""
    full, underfull, changed = [], [_Bin(items, sizes) for items in packing], True
    while changed:
        full += [bin_ for bin_ in underfull if bin_.fill == capacity]
        underfull = [bin_ for bin_ in underfull if 0 < bin_.fill < capacity]
        underfull.sort(key=lambda bin_: -bin_.fill)
        changed = False
        for bin_index in range(len(underfull)):
            changed |= _fill_bin(underfull, bin_index, capacity)
    return [bin_.items for bin_ in full + underfull]


def _fill_bin(bins: list[_Bin], target_index: int, capacity: int) -> bool:
    """Fill the target bin from later bins, emptiest first, and return whether it changed."""
    target = original = bins[target_index]
    single_mask, pair_mask = _acceptable_sizes(target, capacity)
    for source_index in range(len(bins) - 1, target_index, -1):
        source = bins[source_index]
        if (
            source.either & single_mask or source.singles & pair_mask
        ) and source.fill <= target.fill:
            outgoing, incoming = _find_best_swap(target, source, capacity - target.fill)
            bins[source_index] = source.exchanged(incoming, outgoing)
            bins[target_index] = target = target.exchanged(outgoing, incoming)
            if target.fill == capacity:
                break
            single_mask, pair_mask = _acceptable_sizes(target, capacity)
    return target is not original


def _acceptable_sizes(target: _Bin, capacity: int) -> tuple[int, int]:
    """Return bitsets of sizes that improve the bin when replacing at most one item, or a pair."""
    free_space, covered = capacity - target.fill, 1
    single_mask = (target.singles | 1) << 1
    pair_mask = target.doubles << 1
    while (step := min(covered, free_space - covered)) > 0:
        single_mask |= single_mask << step
        pair_mask |= pair_mask << step
        covered += step
    return single_mask, pair_mask


def _find_best_swap(
    target: _Bin, source: _Bin, free_space: int
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    def outgoing_size_mask(gain: int) -> int:
        return (
            target.singles | 1
        ) & source.either >> gain | target.doubles & source.singles >> gain

    gain = next(filter(outgoing_size_mask, range(free_space, 0, -1)))
    outgoing_size = outgoing_size_mask(gain).bit_length() - 1
    return target.offers[outgoing_size], source.offers[outgoing_size + gain]
