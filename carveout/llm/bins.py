"""Bin packing over a histogram of item lengths, with a cost that depends only on bin capacity.

Items of equal length are interchangeable, as are bins with the same contents. Each step therefore
processes a whole batch of identical bins, with the same result as packing item by item.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Batch(NamedTuple):
    """Identical ``bins``, each with free capacity ``room`` and (length, copies) ``contents``."""

    room: int
    bins: int
    contents: tuple[tuple[int, int], ...]

    def plus(self, num_bins: int, length: int, copies: int) -> "Batch":
        return Batch(
            self.room - length * copies, num_bins, (*self.contents, (length, copies))
        )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Batch], np.ndarray]:
    """Return the bins guaranteed to appear in some optimal packing, and the remaining counts.

    ``counts[n]`` is the number of items of length n, and the last index is the bin capacity. A set
    of items dominates another if the other can be partitioned into subsets that each fit in place
    of one of its items. If one set dominates all others containing a given item, fixing it as a bin
    preserves optimality (Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem", 1990). Removing items only eliminates competing sets, so a dominant set is
    fixed as many times as the counts allow.
    """
    capacity = len(counts) - 1
    remaining = counts.copy()
    fixed = []
    while True:
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (dominant := _find_dominant_items(length, remaining)) is not None
            ):
                contents = Counter([length, *dominant])
                num_bins = int(
                    min(remaining[item] // copies for item, copies in contents.items())
                )
                remaining[list(contents)] -= num_bins * np.array(
                    list(contents.values())
                )
                free_space = capacity - length - sum(dominant)
                fixed.append(Batch(free_space, num_bins, tuple(contents.items())))
        if len(fixed) == prev_num_fixed:
            return fixed, remaining


def _find_dominant_items(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to two items that are provably optimal to pack with this length, or None."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    items = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if len(items) < 2 or items[-1] == free_space or items[:2].sum() > free_space:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the longest preceding item that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    has_pair = pair_idx >= 0
    if items[-1] >= (items + items[pair_idx])[has_pair].max():
        return items[-1:].tolist()
    if has_pair[-1] and items[pair_idx[-1]] == items[pair_idx[has_pair]].max():
        return items[[-1, pair_idx[-1]]].tolist()
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[Batch]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    batches: list[Batch] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(batches, (length,))
            batch = (
                batches.pop(idx)
                if idx < len(batches)
                else Batch(capacity, remaining, ())
            )
            copies = min(batch.room // length, remaining)
            num_filled = min(batch.bins, remaining // copies)
            insort(batches, batch.plus(num_filled, length, copies))
            if batch.contents and num_filled < batch.bins:
                insort(batches, batch._replace(bins=batch.bins - num_filled))
            remaining -= num_filled * copies
    return batches
