"""Which lengths to put together so that few sequences hold them all.

The classic cutting-stock problem: a linear program over patterns (how many items
of each size one sequence holds) whose patterns are found as they are needed, by a
knapsack over the program's prices.  It works on the histogram of sizes alone, so
its cost does not depend on the number of documents.
"""

from __future__ import annotations

import numpy as np

GAP = 0.001


def best_pattern(value: np.ndarray, size: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits: dynamic program over capacities.

    ``size`` rises.  Items worth no more than a smaller one are passed over.  Each other
    item is added to all capacities at once, as often as it pays.
    """
    dearer = value > np.maximum.accumulate(np.append(0.0, value[:-1])) + 1e-12
    items, worth = np.flatnonzero(dearer), [np.zeros(capacity + 1)]
    for k in items:
        rows = capacity // size[k] + 1
        before = np.zeros(rows * size[k])
        before[: capacity + 1] = worth[-1]
        paid = value[k] * np.arange(rows)[:, None]  # row r: r more of this item than in row 0
        worth.append((np.maximum.accumulate(before.reshape(rows, size[k]) - paid) + paid).ravel()[: capacity + 1])
    counts, room = np.zeros(len(size), np.int64), capacity
    for at in range(len(items), 0, -1):
        while worth[at][room] > worth[at - 1][room] + 1e-12:
            counts[items[at - 1]] += 1
            room -= size[items[at - 1]]
    return float(worth[-1][capacity]), counts


def largest_first(size: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first plan in fractions: fill up with the largest sizes not yet used up.  Each
    pattern uses up one size, so there are as many as sizes, and they form a basis."""
    left, patterns, used = demand.astype(float), np.zeros((len(size), len(size))), np.zeros(len(size))
    open_sizes = list(range(len(size)))[::-1]
    while open_sizes:
        column, room = np.zeros(len(size)), capacity
        for k in open_sizes:
            column[k], room = divmod(room, size[k])
        times = np.where(column > 0, left / np.maximum(column, 1), np.inf)
        out = int(times.argmin())
        patterns[:, out], used[out] = column, times[out]
        left = np.maximum(left - times[out] * column, 0)
        open_sizes.remove(out)
    return patterns, used


def relaxed_patterns(size: np.ndarray, demand: np.ndarray, capacity: int, most_steps: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, by the simplex method with column generation.

    Stops when no plan can need less by more than the share ``GAP``; if that should take
    more than ``most_steps`` exchanges, the plan so far is used, which is complete at any time.
    """
    patterns, used = largest_first(size, demand, capacity)
    inverse = np.linalg.inv(patterns)
    least = float(size @ demand) / capacity
    for _ in range(most_steps):
        if used.sum() <= (1 + GAP) * least:
            break
        price = inverse.sum(axis=0)
        worth, column = best_pattern(price, size, capacity)
        if worth <= 1 + 1e-9:
            break
        least = max(least, float(price @ demand) / worth)  # no plan needs less: prices over the dearest pattern
        change = inverse @ column
        steps = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        out = int(steps.argmin())
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        patterns[:, out] = column
        pivot = inverse[out] / change[out]
        inverse = inverse - np.outer(change, pivot)
        inverse[out] = pivot
    return patterns.astype(np.int64), used


def plan_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(items of each size in one sequence, number of such sequences), together exactly
    ``demand[s - 1]`` items of each size s = 1 .. capacity.

    Pattern counts are rounded down; what then remains is packed largest first.
    """
    left, plan = demand.astype(np.int64).copy(), []
    present = np.flatnonzero(demand)
    if not len(present):
        return plan
    patterns, used = relaxed_patterns(present + 1, demand[present].astype(float), capacity)
    for column, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64)):
        need = column > 0
        if (times := min(times, int((left[present][need] // column[need]).min()))) > 0:
            row = np.zeros_like(left)
            row[present] = column
            plan.append((row, int(times)))
            left -= times * row
    while left.any():
        row, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            row[k] = min(left[k], room // (k + 1))
            room -= row[k] * (k + 1)
        need = row > 0
        times = int((left[need] // row[need]).min())
        plan.append((row, times))
        left -= times * row
    return plan
