"""Word-level text encoding, cached so that each distinct word is encoded once per task."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm import arrays

_MAX_CACHE_BYTES = 32 * 2**20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Memoizes `compute` per word. The cache is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._values = self._compute(self._words)

    def values(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and storing any cache misses."""
        if self._words.nbytes + self._values.nbytes > _MAX_CACHE_BYTES:
            self._clear()
        encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table on the batch, since it is the smaller side.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        return self._values.take(cache_indices[encoded.indices.to_numpy()])

    def joined(self, texts: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word value lists of each text, given as a list of words."""
        word_values = self.values(texts.flatten())
        offsets = arrays.list_offsets(word_values)[arrays.list_offsets(texts)]
        return arrays.to_list_array(word_values.flatten(), offsets)
