"""Subset-sum solver that chooses how many documents of each length fill a token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# This many tokens of a budget are left to dynamic programming; the rest are sampled proportionally.
EXACT_SOLVER_TOKENS = 2**16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length best approximate ``budget``.

    The result is optimal for any budget. All but EXACT_SOLVER_TOKENS of it is first sampled
    proportionally, which preserves the length distribution and keeps the knapsack table small. If
    the knapsack then misses the budget, documents are swapped, including those already sampled.
    """
    rng = np.random.default_rng(seed)
    selected = _sample_proportionally(
        lengths, counts, max(0, budget - EXACT_SOLVER_TOKENS), rng
    )
    selected += _solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )
    return (
        selected
        if budget <= EXACT_SOLVER_TOKENS
        else _refine_with_swaps(lengths, counts, selected, budget, rng)
    )


def _sample_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the same fraction of each length, with stochastic rounding, within the budget."""
    selected = np.zeros_like(counts)
    available_tokens = int(lengths @ counts)
    for idx in np.argsort(-lengths):
        length = int(lengths[idx])
        count = int(counts[idx])
        if length:
            quota = int(count * budget / available_tokens + rng.random())
            selected[idx] = num_docs = min(quota, count, budget // length)
            budget = budget - num_docs * length
            available_tokens = available_tokens - count * length
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve the bounded knapsack: return the counts whose token total is closest to the budget.

    Documents of each length are grouped into power-of-two items, which can sum to any count. The
    DP table stores the item that first reached each total, which is enough for backtracking.
    """
    # Any larger total is further from the budget than selecting nothing or dropping one document.
    max_total = budget + min(budget, int(lengths.max(initial=0)))
    items = [
        (idx, num_docs)
        for idx in np.flatnonzero((lengths > 0) & (lengths <= max_total))
        for num_docs in _powers_of_two(
            min(int(counts[idx]), max_total // int(lengths[idx]))
        )
    ]
    reachable = np.zeros(max_total + 1, bool)
    first_item = np.zeros(max_total + 1, np.int32)
    reachable[0] = True
    for item_idx in rng.permutation(len(items)):
        if reachable[budget]:
            break
        idx, num_docs = items[item_idx]
        num_tokens = num_docs * lengths[idx]
        new_totals = (
            np.flatnonzero(reachable[:-num_tokens] & ~reachable[num_tokens:])
            + num_tokens
        )
        reachable[new_totals], first_item[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        idx, num_docs = items[first_item[total]]
        selected[idx] += num_docs
        total -= num_docs * lengths[idx]
    return selected


def _refine_with_swaps(
    lengths: np.ndarray,
    counts: np.ndarray,
    selected: np.ndarray,
    budget: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a copy of ``selected`` with the swaps that bring its total closest to the budget."""
    # Every total is a multiple of the lengths' GCD, so the search can stop at the nearest multiple.
    gcd = int(np.gcd.reduce(lengths)) or 1
    min_error = min(budget % gcd, -budget % gcd)
    order = rng.permutation(np.flatnonzero(lengths)).tolist()
    removable, addable = (
        [
            (idx, int(lengths[idx]), int(doc_counts[idx]))
            for idx in order
            if doc_counts[idx]
        ]
        for doc_counts in (selected, counts - selected)
    )
    best_excess = int(lengths @ selected) - budget
    best_moves = None
    for excess, moves in _balanced_swaps(removable, addable, best_excess):
        if abs(excess) < abs(best_excess):
            best_excess, best_moves = excess, moves
        if abs(best_excess) == min_error:
            break

    selected = selected.copy()
    while best_moves:
        idx, delta, best_moves = best_moves
        selected[idx] += delta
    return selected


def _balanced_swaps(
    removable: list[tuple], addable: list[tuple], initial_excess: int
) -> Iterator[tuple]:
    """Yield each excess over the budget reachable by swaps, with a linked list of the moves.

    Implements Pisinger's balancing over (index, length, count) tuples of the selected and
    unselected documents. The optimal swaps can be ordered so that documents are added only below
    the budget and removed only above it, which bounds the excess by the longest document. Both
    lists are consumed in order, and for each excess only the path with the earliest position in
    ``removable`` is kept.
    """
    best_paths = {}

    def expand_states(stack: list[tuple], within_budget: set[int]) -> Iterator[tuple]:
        while stack:
            excess, position, moves = stack.pop()
            best_position, _ = best_paths.get(excess, ((len(removable), 1), None))
            if position >= best_position:
                continue
            best_paths[excess] = position, moves
            yield excess, moves
            if excess <= 0:
                within_budget.add(excess)
                continue
            start, num_removed = position
            for cursor, (idx, length, count) in enumerate(
                removable[start : best_position[0] + 1], start
            ):
                next_removed = num_removed + 1 if cursor == start else 1
                if next_removed <= count:
                    stack.append(
                        (excess - length, (cursor, next_removed), (idx, -1, moves))
                    )

    yield from expand_states([(initial_excess, (0, 0), None)], set())
    for idx, length, count in addable:
        frontier = {excess for excess in best_paths if excess < 0}
        while count and frontier:
            stack = [
                (x + length, best_paths[x][0], (idx, 1, best_paths[x][1]))
                for x in sorted(frontier)
            ]
            frontier, count = set(), count - 1
            yield from expand_states(stack, frontier)


def _powers_of_two(count: int) -> list[int]:
    """Split ``count`` into increasing powers of two (1, 2, 4, ...) plus any remainder."""
    parts = []
    while count:
        parts.append(min(2 ** len(parts), count))
        count -= parts[-1]
    return parts
