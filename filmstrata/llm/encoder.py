"""Encode texts to token ids, using fast paths that are validated against a probe text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filmstrata.llm import arrays
from filmstrata.llm.words import WordCache

# Most words consist of Latin letters, unaffected by normalization, plus trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?"

_PROBE_TEXT = "The  cat's 12 HATS,\tNaïve\n\ncafé... in (old) boxes. qzxjv À? straße!"
_TEXTS_PER_CALL = 2048
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits on punctuation, alphabetic words are passed
    directly to its model, and their case and punctuation variants share a cache entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spellings = {code: self._spelling(chr(code)) for code in range(256)}
        self._parts = WordCache(self._encode_parts)
        expected = self._whole(pa.array([_PROBE_TEXT])).flatten()
        words = pa.array(_PROBE_TEXT.split())
        valid_encoders = [
            fn
            for fn in (self._in_parts, self._whole)
            if fn(words).flatten() == expected
        ]
        self._words = WordCache(valid_encoders[0]) if valid_encoders else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._words is None:
            return self._whole(texts)
        return self._words.joined(pc.ascii_split_whitespace(texts))

    def _spelling(self, char: str) -> str:
        """Return the character after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _in_parts(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_simple, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        data, offsets = arrays.flatten_bytes(words)
        lengths = np.diff(offsets) - pc.binary_length(stems).to_numpy()
        suffix_bytes = data[arrays.concat_ranges(offsets[1:] - lengths, lengths)]
        suffixes = arrays.to_binary_array(
            suffix_bytes, arrays.lengths_to_offsets(lengths)
        ).view(pa.string())
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays([stems, suffixes]).take(interleaved_indices)
        return self._parts.joined(
            arrays.to_list_array(parts, 2 * np.arange(len(words) + 1))
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        is_alpha = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$").to_numpy(False)
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        ids, offsets = [], [0]
        for word in parts.filter(is_alpha).to_numpy(False):
            ids += [token.id for token in tokenize(word.translate(translation_table))]
            offsets.append(len(ids))
        encoded = [
            self._whole(parts.filter(~is_alpha)),
            arrays.to_list_array(np.array(ids, np.int32), offsets),
        ]
        return pa.concat_arrays(encoded).take(
            arrays.stable_argsort(arrays.stable_argsort(is_alpha))
        )
