"""Select how many documents of each length to take so their total size matches a token budget."""

import numpy as np

EXACT_TOKENS = 100_000


def select_within_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    exact_tokens: int = EXACT_TOKENS,
) -> np.ndarray:
    """Return how many documents to select per length, given positive ``lengths`` and ``counts``.

    The last ``exact_tokens`` of the budget (or all of it, if smaller) are filled by a bounded
    knapsack solver, which finds the closest total reachable with the remaining documents. The rest
    is allocated proportionally across lengths. This keeps the DP table small for any budget and
    preserves the source's average document length.
    """
    selected = _allocate_proportionally(lengths, counts, max(0, budget - exact_tokens))
    return selected + _solve_bounded_knapsack(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length, carrying rounding remainders to shorter lengths."""
    selected = np.zeros_like(counts)
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        selected[index] = min(
            count,
            (budget * cumulative_tokens // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * int(selected[index])
    return selected


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``; ties go to the lower total."""
    # Totals above twice the budget are further from it than an empty selection.
    table_size = 2 * budget + 1
    items = [
        (index, num_docs)
        for index, max_count in enumerate(
            np.minimum(counts, (table_size - 1) // lengths).tolist()
        )
        for num_docs in _binary_split(max_count)
    ]
    np.random.default_rng(seed).shuffle(items)

    reachable = np.zeros(table_size, bool)
    reachable[0] = True
    backpointers = np.zeros(table_size, np.int32)
    for item_index, (index, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        size = num_docs * lengths[index]
        new_totals = size + np.flatnonzero(reachable[:-size] > reachable[size:])
        reachable[new_totals], backpointers[new_totals] = True, item_index

    candidates = np.flatnonzero(reachable)
    remaining = candidates[np.abs(candidates - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        index, num_docs = items[backpointers[remaining]]
        selected[index] += num_docs
        remaining -= num_docs * lengths[index]
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to ``count``."""
    powers = [1 << power for power in range((count + 1).bit_length() - 1)]
    return powers + [count - sum(powers)] * (count > sum(powers))
