"""Toxicity features from the compressed size of word windows under two zstandard dictionaries."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from filmstrata.llm import arrays

# Compression gain thresholds, in bytes, at which windows are counted.
GAIN_STEPS = (2, 3, 4, 5)

_TRAINED_DICT_BYTES = 2**15
_VERBATIM_BYTES = 2**17
_MAX_NON_TOXIC_WINDOWS = 100_000
_PREFIX_LENGTHS = range(3, 13)
_MIN_PURITY = 0.7
_MIN_EVIDENCE = 12

# The prefix makes a match at the start of a window save more than one in the middle. The padding
# prevents zstandard from storing such short inputs uncompressed.
_WINDOW_PREFIX = b"\x01\x02\x03"
_PADDING = b"\x00" * 32


def sliding_word_windows(texts: pa.Array, window_size: int) -> pa.ListArray:
    """Return each text's sliding windows of lowercase words, stripped of outer punctuation."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(tokens.flatten(), string.punctuation)
    non_empty = pc.binary_length(words).to_numpy() > 0
    words = words.filter(non_empty)
    offsets = arrays.lengths_to_offsets(non_empty)[arrays.list_offsets(tokens)]
    if window_size > 1:
        starts = np.arange(len(words))
        lengths = np.minimum(
            window_size, np.repeat(offsets[1:], np.diff(offsets)) - starts
        )
        parts = words.take(arrays.concat_ranges(starts, lengths))
        words = pc.binary_join(
            arrays.to_list_array(parts, arrays.lengths_to_offsets(lengths)), " "
        )
    return arrays.to_list_array(words, offsets)


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> pa.Array:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        framed = _frame_windows(windows)
        return pa.array(_lengths(self.ordinary, framed) - _lengths(self.toxic, framed))


def train_dictionary_pair(
    windows: pa.Array, toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> DictionaryPair:
    """Train both dictionaries from windows and their toxic and non-toxic document frequencies.

    Nearly all text in a toxic document is non-toxic, so the toxic dictionary is trained only on
    discriminative windows. The non-toxic one also includes similar benign windows (hard negatives).
    """
    has_toxic_prefix = _toxic_prefix_mask(windows, toxic_counts, non_toxic_counts)

    def select_by_frequency(mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        return windows.filter(mask).take(np.argsort(-counts[mask], kind="stable"))

    positives = _frame_windows(
        select_by_frequency(has_toxic_prefix & (toxic_counts > 0), toxic_counts)
    )
    negatives = _frame_windows(
        select_by_frequency(
            ~has_toxic_prefix & (non_toxic_counts > 0), non_toxic_counts
        )[:_MAX_NON_TOXIC_WINDOWS]
    )
    toxic_dictionary = _build_dictionary(positives, positives)
    size_deltas = _lengths(toxic_dictionary, negatives) - np.array(
        [len(window) for window in negatives]
    )
    hard_negatives = [negatives[i] for i in np.argsort(size_deltas, kind="stable")]
    return DictionaryPair(
        toxic_dictionary, _build_dictionary(negatives, hard_negatives)
    )


def _toxic_prefix_mask(
    windows: pa.Array, toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag windows with a prefix that meets the toxic purity and log-likelihood ratio minimums."""
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + non_toxic_counts.sum() + 2
    )
    terminated = pc.binary_join_element_wise(windows, "", " ")
    mask = np.zeros(len(windows), bool)
    candidates = np.arange(len(windows))
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            terminated.take(candidates), 0, length
        ).dictionary_encode()
        prefix_ids = prefixes.indices.to_numpy()
        positives = np.bincount(prefix_ids, toxic_counts[candidates])
        negatives = np.bincount(prefix_ids, non_toxic_counts[candidates])
        purity = (positives + 1e-9) / (positives + negatives + 2e-9)
        log_ratio = positives * np.log(purity / base_rate) + negatives * np.log(
            (1 - purity) / (1 - base_rate)
        )
        is_toxic = (purity >= max(_MIN_PURITY, base_rate)) & (
            log_ratio >= _MIN_EVIDENCE
        )
        mask[candidates[is_toxic[prefix_ids]]] = True
        candidates = candidates[
            (~is_toxic & (-positives * np.log(base_rate) >= _MIN_EVIDENCE))[prefix_ids]
        ]
    return mask


def _frame_windows(windows: pa.Array) -> list[bytes]:
    return [
        _WINDOW_PREFIX + window + b" "
        for window in windows.cast(pa.binary()).to_numpy(False)
    ]


def _build_dictionary(samples: list[bytes], verbatim: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary on `samples` and append the leading bytes of `verbatim`."""
    try:
        trained = zstandard.train_dictionary(
            _TRAINED_DICT_BYTES, samples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train a dictionary.
        trained = b"\xff" * 8
    return trained + b"".join(verbatim)[:_VERBATIM_BYTES] + b"\xff" * 8


def _lengths(dictionary: bytes, framed: Sequence[bytes]) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.array([len(compress(window + _PADDING)) for window in framed], np.int32)


def evidence(windows: pa.ListArray, gains: np.ndarray) -> np.ndarray:
    """Return log1p window counts per text: overall, then total and distinct per gain threshold."""
    offsets = arrays.list_offsets(windows)
    counts = [np.diff(offsets)]
    for threshold in GAIN_STEPS:
        hits = np.flatnonzero(gains >= threshold)
        text_ids = offsets.searchsorted(hits, "right") - 1
        window_ids = windows.flatten().take(hits).dictionary_encode().indices.to_numpy()
        distinct = np.unique(text_ids << 32 | window_ids) >> 32
        counts += [
            np.bincount(ids, minlength=len(windows)) for ids in (text_ids, distinct)
        ]
    return np.log1p(np.column_stack(counts))
