"""Packing tokenised documents into few sequences of bounded length, cutting only overlong ones.

Pieces are dealt at random into groups of bounded size, so each group has the corpus's mix of
lengths, and `bins.pack` packs each. The emptiest sequences of all groups are then opened, pooled
and packed again, until one group holds them all. Placing shuffles only lengths, never tokens.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from filmstrata.llm import arrays, bins
from filmstrata.llm.encoder import Encoder
from filmstrata.llm.frames import limit_arrow_batch_size, select_texts
from filmstrata.operators.joins import null_safe_join
from filmstrata.operators.schema import union_by_name
from filmstrata.scratch import materialize, materialize_with_count

CAPACITY = 4096
GROUP_SIZE = 4096

_REPACK_FRACTION = 1 / 64
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PACKED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and then `end_id`. One longer than `capacity` is cut into pieces
    of that length and a rest. `start` is a piece's place in its document and `offset` that in its
    sequence; the checksum is of its ids as little-endian 32-bit numbers.

    A null text is empty, and so one token long. Every row is packed, also if it repeats or has no
    doc_id. Other columns are ignored, and an empty table gives an empty result.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return pack_pieces(
            split_into_pieces(docs, tokenizer_path, end_id, capacity), capacity
        )


def training_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """The sequences of `pack_documents` themselves: (sequence_id, ids, offsets of the pieces)."""
    pieces = materialize(
        split_into_pieces(docs, tokenizer_path, end_id, capacity, with_ids=True)
    )
    key = ["doc_id", "piece", "length", "ids_crc32"]
    contents = pieces.select(*key, "ids").dropDuplicates(key)
    return (
        null_safe_join(pack_pieces(pieces, capacity), contents, key, "inner")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("parts"))
        .selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of `pack_documents` before they are placed; `with_ids` adds their token `ids`."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(Tokenizer.from_str(shared.value))
        for batch in arrays.split_batches(batches, "text"):
            pieces = _pieces(
                batch["doc_id"], encoder.encode(batch["text"]), end_id, capacity
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    return select_texts(docs).mapInArrow(
        cut, f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    )


def _pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = arrays.list_offsets(tokens)
    ids = np.insert(tokens.flatten().to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    totals = np.diff(offsets) + 1
    counts = (totals + capacity - 1) // capacity
    rows = np.repeat(np.arange(len(counts)), counts)
    numbers = arrays.concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(totals[rows] - numbers * capacity, capacity)
    bounds = arrays.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": numbers.astype(np.int32),
            "start": numbers * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[first:last]) for first, last in pairwise(bounds.tolist())
            ],
            "ids": arrays.to_list_array(ids, bounds),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Give each piece a `sequence_id` and an `offset`. One task packs about `group_size` pieces."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # A stored serial number spreads even rows that are alike in every column.
    numbered = pieces.select(*columns, monotonically_increasing_id().alias("serial"))
    loose, left = materialize_with_count(numbered, F.count("length"))
    settled = []
    for attempt in count():
        groups = max(1, ceil(left / group_size))
        dealt = loose.withColumn(
            "group", pmod(xxhash64("serial", lit(attempt)), groups)
        )
        placed = _pack_groups(dealt, capacity, reopen=groups > 1)
        placed, left = materialize_with_count(placed, count_if(isnull("sequence_id")))
        settled.append(placed.filter("sequence_id IS NOT NULL").drop("serial"))
        if not left:
            break
        loose = placed.filter("sequence_id IS NULL").select(*columns, "serial")
    return union_by_name(settled)


def _pack_groups(dealt: DataFrame, capacity: int, reopen: bool) -> DataFrame:
    """Pack each group. A sequence is named by its first piece's serial, unless it is reopened."""

    def pack_group(group: pa.Table) -> pa.Table:
        arrays.release_memory()
        group = group.sort_by("serial")
        lengths = group["length"].to_numpy()
        packing = bins.pack(lengths.tolist(), capacity)
        order = np.concatenate(packing)
        counts = np.array([len(items) for items in packing])
        bounds = arrays.lengths_to_offsets(counts)
        before = arrays.lengths_to_offsets(lengths[order])
        underfull = np.diff(before[bounds]) < capacity
        near_end = bounds[1:] >= len(group) * (1 - _REPACK_FRACTION)
        reopened = underfull & near_end & (bounds[:-1] * 2 > len(group)) & reopen
        ids = group["serial"].to_numpy()[order[bounds[:-1]]]
        sequence_ids = pa.array(
            np.repeat(ids, counts), mask=np.repeat(reopened, counts)
        )
        offsets = pa.array(before[:-1] - np.repeat(before[bounds[:-1]], counts))
        placed = (
            group.drop_columns("group")
            .take(order)
            .append_column("sequence_id", sequence_ids)
        )
        return placed.append_column("offset", offsets)

    return dealt.groupBy("group").applyInArrow(
        pack_group, f"{_PACKED_PIECE_SCHEMA}, serial bigint"
    )
