"""SentencePiece encoding and decoding of documents. Tasks process their batches independently."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmstrata.llm import arrays
from filmstrata.llm.frames import select_texts
from filmstrata.llm.piece_model import SPACE_MARK, PieceModel
from filmstrata.llm.words import WordCache


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row of `docs` as SentencePiece token ids, returning (doc_id, ids, lossless).

    Pieces never cross word boundaries, so each batch indexes only words the task has not cached.
    `lossless` indicates whether the ids decode back to the original text. It is true unless the
    text contains U+2581, which SentencePiece uses to represent a space.

    Null or empty text produces no ids. Rows are encoded independently, including duplicates and
    rows with a null doc_id. Other columns are ignored, and empty input returns an empty result.
    """
    model = PieceModel(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(model.encode_words)
        for batch in arrays.split_batches(batches, "text"):
            ids = cache.joined(split_words(batch["text"]))
            lossless = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    schema = "doc_id bigint, ids array<int>, lossless boolean"
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text).

    A null list is treated as empty. Null, special and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    model = PieceModel(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on the first space of every run. Remaining spaces prefix the next word."""
    data, offsets = arrays.flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_delimiter = (data == 0x20) & arrays.change_mask(data)
    is_delimiter[text_starts] = False
    is_word_start = is_delimiter.copy()
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    bounds = np.append(starts, len(data)) - arrays.lengths_to_offsets(
        is_delimiter[starts]
    )
    words = arrays.to_binary_array(data[~is_delimiter], bounds).view(pa.string())
    return arrays.to_list_array(words, starts.searchsorted(offsets))
