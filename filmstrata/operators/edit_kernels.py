"""Executor-side kernels for the edit distance join, which find the matching strings in one tile.

If a string is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li et al., "Pass-Join", 2011), so only strings that share a segment need comparing. Common
phrases can still produce skewed buckets. Two matching strings remain within k edits once their
shared segment is removed, so an oversized bucket is split recursively on the remainders until it
is cheap to compare or the remainders are too short to split.

Equal-length strings are stored as a matrix of code points, one column per string. This module is
pickled by value for the executors, so it must not import anything else from the package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHARS_PER_BATCH = 2**20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_pairs(
    tile: pa.Table, max_edits: int, comparisons_per_text: int
) -> Iterator[pa.RecordBatch]:
    """Yield each pair within `max_edits` once. All right strings in the tile must be equal length."""
    right = tile.select(["rightText", "rightTag"]).filter(tile["rightText"].is_valid())
    left = tile.select(["leftText", "leftTag", "ownLength"]).filter(
        tile["leftText"].is_valid()
    )
    if not len(left) or not len(right):
        return
    lengths = left["ownLength"].to_numpy()
    right_matrix = _to_codepoint_matrix(right["rightText"])
    left = left.drop_columns("ownLength").combine_chunks()
    right = right.combine_chunks()
    for length in np.unique(lengths):
        left_subset = left.filter(lengths == length)
        left_matrix = _to_codepoint_matrix(left_subset["leftText"])
        matches = []
        for i, j in _rebatch_pairs(
            _generate_candidates(
                left_matrix, right_matrix, max_edits, comparisons_per_text
            ),
            int(length),
        ):
            distances = _bounded_edit_distances(
                left_matrix.take(i, 1), right_matrix.take(j, 1), max_edits
            )
            encoded = (i * len(right) + j) * (max_edits + 1) + distances
            matches.append(encoded[distances <= max_edits])
        # Deduplicate, since a pair is found once for each segment it shares.
        encoded = np.sort(np.concatenate(matches)) if matches else np.zeros(0, np.int64)
        encoded = encoded[np.diff(encoded, prepend=-1) > 0]
        batch_size = _batch_size(int(length))
        for offset in range(0, len(encoded), batch_size):
            pairs, distances = np.divmod(
                encoded[offset : offset + batch_size], max_edits + 1
            )
            i, j = np.divmod(pairs, len(right))
            columns = [
                *left_subset.take(i).columns,
                *right.take(j).columns,
                distances.astype(np.int32),
            ]
            names = [*left.column_names, *right.column_names, "editDistance"]
            yield from pa.table(columns, names).to_batches()


def _generate_candidates(
    left: np.ndarray, right: np.ndarray, max_edits: int, comparisons_per_text: int
) -> PairBatches:
    """Yield batches of candidate (left, right) column indices that include every true match."""
    num_left = left.shape[1]
    num_right = right.shape[1]
    if num_left * num_right > comparisons_per_text * (num_left + num_right):
        left, right = _strip_common_affixes(left, right)
        if len(right) > max_edits:
            for left_segment, right_segment in _segment_alignments(
                len(left), len(right), max_edits
            ):
                yield from _candidates_for_segment(
                    left,
                    left_segment,
                    right,
                    right_segment,
                    max_edits,
                    comparisons_per_text,
                )
            return
    yield from _expand_ranges(
        np.zeros(num_left, np.int64), np.full(num_left, num_right)
    )


def _segment_alignments(
    left_length: int, right_length: int, max_edits: int
) -> Iterator[tuple[slice, slice]]:
    """Yield (left, right) slices for each right segment at every shift the edit budget allows."""
    num_segments = max_edits + 1
    for segment in range(num_segments):
        start = right_length * segment // num_segments
        stop = right_length * (segment + 1) // num_segments
        for shift in range(max(-segment, -start), min(segment, left_length - stop) + 1):
            if abs(left_length - right_length - shift) <= max_edits - segment:
                yield slice(start + shift, stop + shift), slice(start, stop)


def _candidates_for_segment(
    left: np.ndarray,
    left_segment: slice,
    right: np.ndarray,
    right_segment: slice,
    max_edits: int,
    comparisons_per_text: int,
) -> PairBatches:
    """Yield candidate pairs with equal segment hashes, recursively splitting oversized buckets."""
    hash_powers = np.cumprod(
        np.full(left_segment.stop - left_segment.start, _HASH_BASE)
    )
    left_hashes = hash_powers @ left[left_segment]
    right_hashes = hash_powers @ right[right_segment]
    left_order = np.argsort(left_hashes)
    right_order = np.argsort(right_hashes)
    left_hashes = left_hashes[left_order]
    right_hashes = right_hashes[right_order]
    buckets, left_starts, left_counts = np.unique(
        left_hashes, return_index=True, return_counts=True
    )
    right_starts = np.searchsorted(right_hashes, buckets)
    right_counts = np.searchsorted(right_hashes, buckets, "right") - right_starts
    is_oversized = left_counts * right_counts > comparisons_per_text * (
        left_counts + right_counts
    )
    for i, j in _expand_ranges(
        right_starts.repeat(left_counts),
        np.where(is_oversized, 0, right_counts).repeat(left_counts),
    ):
        yield left_order[i], right_order[j]
    for bucket in np.flatnonzero(is_oversized):
        left_indices = left_order[left_starts[bucket] :][: left_counts[bucket]]
        right_indices = right_order[right_starts[bucket] :][: right_counts[bucket]]
        remainders = np.delete(left[:, left_indices], left_segment, 0), np.delete(
            right[:, right_indices], right_segment, 0
        )
        for i, j in _generate_candidates(*remainders, max_edits, comparisons_per_text):
            yield left_indices[i], right_indices[j]


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the prefix and suffix common to all strings.

    This never increases an edit distance, and it removes a long common phrase in a single step.
    """
    for _ in range(2):
        length = min(len(left), len(right))
        stacked = np.hstack([left[:length], right[:length]])
        prefix_length = np.cumprod((stacked == stacked[:, :1]).all(axis=1)).sum()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> PairBatches:
    """Expand ranges into (range index, value) pairs, yielded in batches of bounded size."""
    ends = np.cumsum(sizes)
    for offset in range(0, ends[-1], _CHARS_PER_BATCH):
        positions = np.arange(offset, min(offset + _CHARS_PER_BATCH, ends[-1]))
        range_indices = np.searchsorted(ends, positions, "right")
        yield range_indices, positions - ends[range_indices] + sizes[
            range_indices
        ] + starts[range_indices]


def _rebatch_pairs(batches: PairBatches, length: int) -> PairBatches:
    """Regroup pairs into batches sized for strings of the given `length`."""
    buffer = []
    num_buffered = 0
    batch_size = _batch_size(length)
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= batch_size:
            yield from np.array_split(
                np.hstack(buffer), num_buffered // batch_size, axis=1
            )
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _bounded_edit_distances(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the edit distance between corresponding columns, capped at `max_edits` + 1."""
    cap = max_edits + 1
    first_row = np.minimum(np.arange(len(right) + 1), cap)
    row = first_row.astype(np.min_scalar_type(len(left) + cap + 1))[:, None]
    row = row.repeat(left.shape[1], axis=1)
    for i, left_chars in enumerate(left, start=1):
        low = max(1, i - max_edits)
        high = min(len(right), i + max_edits)
        substitution_costs = row[low - 1 : high] + (right[low - 1 : high] != left_chars)
        row[low : high + 1] = np.minimum(substitution_costs, row[low : high + 1] + 1)
        row[low - 1] = min(i, cap)
        for j in range(low, high + 1):
            np.minimum(row[j], row[j - 1] + 1, out=row[j])
    return np.minimum(row[-1], cap)


def _batch_size(length: int) -> int:
    return max(1, _CHARS_PER_BATCH // (length + 16))


def _to_codepoint_matrix(texts: pa.ChunkedArray) -> np.ndarray:
    codepoints = np.frombuffer("".join(texts.to_numpy()).encode("utf-32-le"), np.uint32)
    return codepoints.reshape(len(texts), len(codepoints) // len(texts)).T.copy()
