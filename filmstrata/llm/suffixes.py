"""Task-local suffix arrays, and LCP arrays computed from the Burrows-Wheeler transform (BWT)."""

import numpy as np

from filmstrata.llm.arrays import change_mask, concat_ranges, stable_argsort


def bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    """Map bytes to symbols 1 to 256 and append 0 as the end sentinel."""
    return np.append(data.astype(np.int16) + 1, np.int16(0))


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols.

    Uses prefix doubling, packing more than two ranks into each sort key while they fit.
    """
    size = len(symbols)
    ranks, sorted_depth = symbols.astype(np.uint32), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (64 - size.bit_length()) // rank_bits)
        keys = np.zeros(size, np.uint64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = stable_argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(change_mask(keys[order]), dtype=np.uint32) - 1
        if ranks[order[-1]] == size - 1:
            return order


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each BWT row's longest common prefix (LCP) length with the previous, up to `limit`.

    Uses breadth-first backward extension (Beller et al., 2013). Rows that share a prefix form an
    interval, and each symbol in that range of the BWT extends the prefix to the left. The LCP at a
    position is n if the first interval to end there belongs to a prefix of n + 1 symbols. Only
    those intervals are extended further, so values are found in increasing order and the search
    can stop at `limit`. The suffixes only need to be sorted to that depth.
    """
    size, bwt = len(bwt), bwt.astype(np.int64)
    by_symbol = stable_argsort(bwt)
    occurrences = bwt[by_symbol] * size + by_symbol
    lf_mapping = np.empty(size, np.int32)
    next_occurrence = np.empty(size, np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    is_last = np.roll(change_mask(bwt[by_symbol]), -1)
    next_occurrence[by_symbol] = np.where(is_last, size, np.roll(by_symbol, -1))

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(limit):
        rows = concat_ranges(lows, highs - lows)
        interval_ids = np.repeat(np.arange(len(lows)), highs - lows)
        # A symbol's last row in an interval maps to the last row of the extended interval.
        last_idx = np.flatnonzero(next_occurrence[rows] >= highs[interval_ids])
        ends = lf_mapping[rows[last_idx]] + 1
        is_unset = lcp[ends] == limit
        last_idx = last_idx[is_unset]
        highs = ends[is_unset]
        if not len(highs):
            break
        lcp[highs] = length
        # Intervals for equal-length prefixes are disjoint, so their bounds sort independently.
        low_keys = np.sort(bwt[rows[last_idx]] * size + lows[interval_ids[last_idx]])
        lows = occurrences.searchsorted(low_keys)
        highs = np.sort(highs)
    return lcp[:size]


def first_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the earliest position in `starts` of each distinct `length`-byte substring, sorted."""
    symbols = bytes_to_symbols(data)
    order = suffix_array(symbols, length)
    group_starts = np.flatnonzero(lcp_array(symbols[order - 1], length) < length)
    eligible = np.full(len(symbols), len(symbols), np.int32)
    eligible[starts] = starts
    earliest = np.minimum.reduceat(eligible[order], group_starts)
    return np.sort(earliest[earliest < len(symbols)])
