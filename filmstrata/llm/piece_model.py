"""Array-backed SentencePiece BPE model that encodes and decodes text within a single task.

All occurrences of all pieces are found by binary search over the text's suffix array. They form
the edges of a lattice, which is relaxed from left to right. BPE does not maximise a sum of scores;
its output is the unique path on which every adjacent pair of pieces is unchanged when re-encoded
in isolation (van Antwerpen and Neubeck, 2024). An edge therefore updates its end position only if
it is compatible with the edge that reached its start, and the ids match SentencePiece exactly.
"""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from filmstrata.llm import arrays
from filmstrata.llm.suffixes import suffix_array, bytes_to_symbols

SPACE_MARK = "▁"

_NO_PIECE = -1
_KEY_SYMBOLS = 7
_MAX_VECTORIZED_BYTES = 64
_PROBE_TEXTS = (
    "Hello,  worłd!\tnaïve 123\n",
    "  unbelievably ﬁne Ａ \U0001fae0 internationalise ",
)


class PieceModel:
    """A BPE model with byte fallback, no text normalisation and a prefix space."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        tokens = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in ids]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            tokens[i]: i for i in ids if not any(check(i) for check in special_checks)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        surfaces = [token.encode() if token in vocab else b"" for token in tokens]
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._scores = np.array([*map(model.get_score, ids), -np.inf], np.float32)
        self._searched = np.array(sorted(vocab.values(), key=surfaces.__getitem__))
        self._index_pieces([surfaces[i] for i in self._searched])
        self._index_merges(vocab)
        for text in _PROBE_TEXTS:
            if self.encode_words(pa.array([text])).to_pylist() != [model.encode(text)]:
                raise ValueError(f"{path} is not a plain BPE model with byte fallback.")
        if any(" " in token.lstrip(" ") for token in vocab):
            raise ValueError(f"{path} has pieces that reach across words.")

    def _index_pieces(self, pieces: list[bytes]) -> None:
        """Pack pieces into keys of `_KEY_SYMBOLS` symbols, padded to lower and upper bounds."""
        self._lengths = np.array([len(piece) for piece in pieces])
        width = -(-self._lengths.max() // _KEY_SYMBOLS) * _KEY_SYMBOLS
        padded = np.frombuffer(
            b"".join(piece.ljust(width) for piece in pieces), np.uint8
        )
        symbols = padded.reshape(len(pieces), width).astype(np.int64) + 1
        in_piece = np.arange(width) < self._lengths[:, None]
        weights = 512 ** np.arange(_KEY_SYMBOLS)
        self._bounds = [
            np.where(in_piece, symbols, pad).reshape(len(pieces), -1, _KEY_SYMBOLS)
            @ weights[::-1]
            for pad in (0, 511)
        ]

    def _index_merges(self, vocab: dict[str, int]) -> None:
        """Precompute pairwise merge scores and the merge states of each piece encoded in isolation.

        A state is a tuple of (first part, last part, score of the next merge).
        """
        scores = self._scores.tolist()
        size = len(self._scores)
        merge_scores, states, self._first_state = {}, [], np.zeros(size, np.int64)
        for token, piece_id in vocab.items():
            for i in range(1, len(token)):
                if token[:i] in vocab and token[i:] in vocab:
                    merge_scores[vocab[token[:i]] * size + vocab[token[i:]]] = scores[
                        piece_id
                    ]
            self._first_state[piece_id], parts = len(states), list(token)
            while True:
                pair_scores = [
                    scores[vocab.get(a + b, _NO_PIECE)] for a, b in pairwise(parts)
                ]
                best_score = max(pair_scores, default=-np.inf)
                states.append(
                    (vocab.get(parts[0], 0), vocab.get(parts[-1], 0), best_score)
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) > 1:
                self._first_state[piece_id] = _NO_PIECE
        self._heads, self._tails, self._next_scores = map(np.array, zip(*states))
        self._join_keys, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Prefix each word with a space and encode it as a list of token ids."""
        prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        data, offsets = arrays.flatten_bytes(prefixed)
        starts, ends, pieces = self._edges(data, offsets)
        last_piece, backpointers, is_boundary = self._relax(
            len(data), starts, ends, pieces
        )
        on_path = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[~is_boundary[positions]]
        path = np.flatnonzero(on_path)
        ids = np.where(
            last_piece[path] < 0, self._byte_ids[data[path - 1]], last_piece[path]
        )
        return arrays.to_list_array(
            ids.astype(np.int32), path.searchsorted(offsets, "right")
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (start, end, piece) for each within-word occurrence of a piece BPE can produce."""
        symbols = bytes_to_symbols(data)
        width = self._bounds[0].shape[1] * _KEY_SYMBOLS
        suffixes = suffix_array(symbols, int(self._lengths.max()))
        padded = np.append(symbols, np.zeros(width + _KEY_SYMBOLS, np.int64))
        keys = np.zeros(len(symbols) + width, np.int64)
        for shift in range(_KEY_SYMBOLS):
            keys = keys * 512 + padded[shift : shift + len(keys)]
        prefixes = keys[suffixes]
        lows = _bisect(prefixes, keys, suffixes, self._bounds[0], np.less)
        highs = _bisect(prefixes, keys, suffixes, self._bounds[1], np.less_equal)
        counts = (highs - lows) * (self._first_state[self._searched] != _NO_PIECE)
        starts = suffixes[arrays.concat_ranges(lows, counts)]
        ends = starts + np.repeat(self._lengths, counts)
        in_word = ends <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        return (
            starts[in_word],
            ends[in_word],
            np.repeat(self._searched, counts)[in_word],
        )

    def _relax(
        self, size: int, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Relax the lattice and return each position's last piece, backpointer and boundary flag.

        No edge crosses a boundary, so the segments between boundaries are relaxed together in
        vectorised steps. Only the tails of the few long segments are processed edge by edge. A
        position with no incoming edge falls back to a single byte.
        """
        deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
            ends, minlength=size + 1
        )
        is_boundary = np.cumsum(deltas) == 0
        positions = np.arange(size + 1)
        depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        by_depth = arrays.stable_argsort(depths)
        starts = starts[by_depth]
        ends = ends[by_depth]
        pieces = pieces[by_depth]
        last_piece = np.full(size + 1, _NO_PIECE)
        backpointers = positions - 1
        n_vectorized = np.count_nonzero(depths < _MAX_VECTORIZED_BYTES)
        for lo, hi in pairwise(
            [*arrays.run_starts(depths[by_depth[:n_vectorized]]), n_vectorized]
        ):
            prev_pieces = last_piece[starts[lo:hi]]
            valid = lo + np.flatnonzero(self._may_follow(prev_pieces, pieces[lo:hi]))
            last_piece[ends[valid]], backpointers[ends[valid]] = (
                pieces[valid],
                starts[valid],
            )
        is_compatible = cache(
            lambda a, b: self._may_follow(np.array([a]), np.array([b]))[0]
        )
        for start, end, piece in zip(
            starts[n_vectorized:], ends[n_vectorized:], pieces[n_vectorized:]
        ):
            if is_compatible(last_piece[start], piece):
                last_piece[end], backpointers[end] = piece, start
        return last_piece, backpointers, is_boundary

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check for each pair whether BPE builds both pieces without merging across them."""
        size = len(self._scores)
        pairs = pa.array(left_ids * size + right_ids).dictionary_encode()
        left_ids, right_ids = np.divmod(pairs.dictionary.to_numpy(), size)
        compatible = np.ones(len(left_ids), bool)
        pending = np.flatnonzero(left_ids != _NO_PIECE)
        left = self._first_state[left_ids[pending]]
        right = self._first_state[right_ids[pending]]
        while len(pending):
            keys = self._tails[left] * size + self._heads[right]
            idx = self._join_keys[:-1].searchsorted(keys)
            cross_scores = np.where(
                self._join_keys[idx] == keys, self._join_scores[idx], -np.inf
            )
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            # Break score ties in favour of the leftmost merge.
            merges_across = (cross_scores > left_scores) & (
                cross_scores >= right_scores
            )
            compatible[pending[merges_across]] = False
            active = ~merges_across & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return compatible[pairs.indices.to_numpy()]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping special and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        data, offsets = arrays.flatten_bytes(self._surfaces.take(flat_ids[in_vocab]))
        bounds = offsets[
            arrays.lengths_to_offsets(in_vocab)[arrays.list_offsets(ids)]
        ].tolist()
        texts = (
            data[start:end].tobytes().removeprefix(b" ")
            for start, end in pairwise(bounds)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _bisect(
    prefixes: np.ndarray,
    keys: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    compare: np.ufunc,
) -> np.ndarray:
    """Count the sorted suffixes that precede each row of keys in `targets` under `compare`."""
    lows = prefixes.searchsorted(targets[:, 0], "left")
    highs = prefixes.searchsorted(targets[:, 0], "right")
    strides = np.arange(targets.shape[1]) * _KEY_SYMBOLS
    while len(pending := np.flatnonzero(lows < highs)):
        mids = (lows[pending] + highs[pending]) // 2
        differences = keys[suffixes[mids, None] + strides] - targets[pending]
        precedes = compare(
            differences[np.arange(len(pending)), (differences != 0).argmax(1)], 0
        )
        lows[pending[precedes]] = mids[precedes] + 1
        highs[pending[~precedes]] = mids[~precedes]
    return lows
