"""Compute a bin-packing plan from a histogram of item lengths.

A bin holds at most two items longer than a third of its capacity, so packing those is a matching problem,
solved by greedily pairing the longest item with the longest one that still fits. Smaller items are then packed
using best-fit decreasing. Bins with identical contents are processed as a group, so time and memory
depend only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of same-length items with ranks in ``[first_rank, end_rank)`` to consecutive bins.

    Starting at ``first_bin``, each bin holds ``per_bin`` items, stored contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    gap: int
    first: int
    number: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` items of each length to bins numbered consecutively from 0."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    packer = _BinPacker(counts, capacity)
    lengths = sorted(length for length, count in counts.items() if count)
    packer.match([length for length in lengths if 3 * length > capacity])
    for length in reversed([length for length in lengths if 3 * length <= capacity]):
        packer.fit_best(length)
    return packer.placements


class _BinPacker:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._capacity = capacity
        self._waiting = dict(counts)
        self._by_gap: list[_BinRange] = []
        self._opened = 0

    def match(self, lengths: list[int]) -> None:
        """Assign large items to bins, pairing them where possible. ``lengths`` must be sorted ascending."""
        while lengths:
            longest = lengths[-1]
            candidates = lengths if self._waiting[longest] > 1 else lengths[:-1]
            num_fitting = bisect_right(candidates, self._capacity - longest)
            bin_items = (
                [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
            )
            bins = self._open(
                min(
                    self._waiting[length] // bin_items.count(length)
                    for length in bin_items
                )
            )
            for length in bin_items:
                bins = self._put(bins, length, per_bin=1)
            self._keep(bins)
            lengths = [length for length in lengths if self._waiting[length]]

    def fit_best(self, length: int) -> None:
        """Pack all items of one length using best fit. A chosen bin remains the best fit until no more items fit."""
        while remaining := self._waiting[length]:
            best_fit_index = bisect_left(self._by_gap, length, key=attrgetter("gap"))
            if best_fit_index < len(self._by_gap):
                bins = self._by_gap.pop(best_fit_index)
            else:
                bins = self._open(max(1, remaining // (self._capacity // length)))
            per_bin = min(bins.gap // length, remaining)
            num_used = min(bins.number, remaining // per_bin)
            self._keep(self._put(bins._replace(number=num_used), length, per_bin))
            self._keep(
                _BinRange(bins.gap, bins.first + num_used, bins.number - num_used)
            )

    def _open(self, num_bins: int) -> _BinRange:
        self._opened += num_bins
        return _BinRange(self._capacity, self._opened - num_bins, num_bins)

    def _put(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_rank = self._counts[length] - self._waiting[length]
        num_items = bins.number * per_bin
        first_offset = self._capacity - bins.gap
        self.placements.append(
            Placement(
                length,
                first_rank,
                first_rank + num_items,
                bins.first,
                per_bin,
                first_offset,
            )
        )
        self._waiting[length] -= num_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _keep(self, bins: _BinRange) -> None:
        if bins.gap and bins.number:
            insort(self._by_gap, bins)
