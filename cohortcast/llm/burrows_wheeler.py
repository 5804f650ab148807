"""Find duplicate substrings within a shard using its suffix array and Burrows-Wheeler transform (BWT)."""

import numpy as np

from cohortcast.llm.arrays import run_start_mask, concat_ranges

# Symbols are byte values plus one, which needs 9 bits and reserves 0 as the end-of-text sentinel.
SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 7


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    ``symbols`` must end with a unique 0 sentinel. Backward search for strings of up to ``depth`` symbols does not
    depend on how the remaining ties are ordered.
    """
    size = len(symbols)
    padded = np.append(symbols, np.zeros(SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(SYMBOLS_PER_KEY):
        keys = keys << SYMBOL_BITS | padded[offset : offset + size]

    order = np.argsort(keys)
    keys, prefix_length = keys[order], SYMBOLS_PER_KEY
    ranks = np.empty(size, np.int64)
    while prefix_length < depth:
        ranks[order] = sorted_ranks = np.cumsum(run_start_mask(keys))
        keys = sorted_ranks << 32 | ranks.take(order + prefix_length, mode="clip")
        # Only ties are out of order, and merge sort is fast on nearly sorted input.
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        prefix_length = 2 * prefix_length
    return order


def lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) of each sorted suffix and its predecessor, capped at ``max_length``.

    Suffixes with a common prefix form an interval. Prepending each symbol in that range of the BWT gives the
    intervals of longer prefixes. In a breadth-first traversal, an interval end first seen at step ``n`` separates
    suffixes with an LCP of exactly ``n``, and only those intervals need to be extended further (Beller, Gog,
    Ohlebusch and Schnattinger, 2013). Ends not reached within ``max_length`` steps lie inside a repeat.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[by_symbol] = np.arange(size)
    # A symbol's previous and next occurrences determine whether a row is its first or last within an interval.
    is_new_symbol = run_start_mask(bwt[by_symbol])
    prev_row = np.where(is_new_symbol, -1, np.roll(by_symbol, 1))[lf_mapping]
    next_row = np.where(np.roll(is_new_symbol, -1), size, np.roll(by_symbol, -1))[
        lf_mapping
    ]

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_length):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The new intervals are disjoint, so sorting starts and ends separately pairs them correctly.
        first_rows = rows[prev_row[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp[ends] == max_length
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def min_owner_per_window(
    data: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum owner across all occurrences of the ``length``-byte window it starts."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    order = suffix_array(symbols, length)
    is_group_start = lcp_array(symbols[order - 1], length)[1:] < length
    positions = order[1:]
    min_owners = np.empty_like(owners)
    group_mins = np.minimum.reduceat(owners[positions], np.flatnonzero(is_group_start))
    min_owners[positions] = group_mins[np.cumsum(is_group_start) - 1]
    return min_owners
