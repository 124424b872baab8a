"""Word shingling, representing each text as a set of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm import arrays


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, and per-text offsets.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than `width` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_offsets = _word_hashes(
        *arrays.flatten_bytes(pc.ascii_lower(texts))
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = arrays.lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= arrays.HASH_MULTIPLIER

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = rolling_hashes[arrays.concat_ranges(starts[:-1], sizes)]
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = arrays.change_mask(hashes)
    is_distinct[offsets[:-1][sizes > 0]] = True
    return hashes[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(arrays.change_mask(in_word), True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    packed_bytes = arrays.sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        content = packed_bytes[positions] << (8 - np.minimum(remaining, 8)) * 8
        return arrays.mix64(content + remaining * arrays.HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    tail_offsets = 8 * arrays.concat_ranges(np.ones_like(long_words), tail_counts)
    word_idx = np.repeat(long_words, tail_counts)
    tail_hashes = hash_blocks(
        starts[word_idx] + tail_offsets, lengths[word_idx] - tail_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, arrays.lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)
