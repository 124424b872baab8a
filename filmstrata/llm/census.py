"""Count hashes across a corpus and join the counts back to the texts that contain them.

Texts are partitioned into chunks and hashes into shards; both scale in number with the corpus. Each
chunk pre-aggregates its hashes before the shuffle, so a passage that appears in every document adds
only one entry per chunk to its shard. Shards return counts only for repeated hashes.

Hashes are truncated to 32 bits within a shard, so about one in 4,000 collides with another.
Collisions can only inflate a count, and equal hashes always get the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from filmstrata.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    release_memory,
    stable_argsort,
)
from filmstrata.llm.frames import join_lookup
from filmstrata.scratch import materialize

_HASHES_PER_CHUNK = 2**19
_HASHES_PER_SHARD = 2**20
_BYTES_PER_CHUNK = 4 * 2**20
_BYTES_PER_ROW = 32
_BLOCK_SCHEMA = "shard bigint, chunk bigint, keys binary, counts binary, marks binary"


@dataclass(frozen=True)
class Tally:
    """Parallel arrays of keys, counts and marks. Each key packs a shard id above a 32-bit hash."""

    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Tally":
        return Tally(self.keys[indices], self.counts[indices], self.marks[indices])

    def merged(self) -> tuple["Tally", np.ndarray]:
        """Return sorted unique keys with total count and minimum mark, plus the inverse indices."""
        order = stable_argsort(self.keys)
        ordered = self[order]
        is_first = change_mask(ordered.keys)
        starts = np.flatnonzero(is_first)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(is_first) - 1
        totals = np.add.reduceat(ordered.counts, starts, dtype=np.int64).clip(
            max=2**32 - 1
        )
        return (
            Tally(
                ordered.keys[starts], totals, np.minimum.reduceat(ordered.marks, starts)
            ),
            inverse,
        )

    def to_blocks(self, chunk_ids: np.ndarray) -> pa.Table:
        """Serialize to one row per run of entries with the same shard and chunk."""
        shard_ids = self.keys >> 32
        starts = np.flatnonzero(change_mask(shard_ids) | change_mask(chunk_ids))
        offsets = np.append(starts, len(shard_ids))
        packed = {
            name: to_binary_array(v.astype(np.uint32), offsets)
            for name, v in vars(self).items()
        }
        return pa.table(
            {"shard": shard_ids[starts], "chunk": chunk_ids[starts]} | packed
        )

    @staticmethod
    def from_blocks(blocks: pa.Table) -> tuple["Tally", np.ndarray]:
        """Deserialize the output of `to_blocks` into its entries and their chunk ids."""
        sizes = pc.binary_length(blocks["keys"]).to_numpy() // 4
        shard_ids, chunk_ids = (
            np.repeat(blocks[name].to_numpy(), sizes) for name in ("shard", "chunk")
        )
        keys, counts, marks = (
            flatten_bytes(blocks[name])[0].view(np.uint32)
            for name in ("keys", "counts", "marks")
        )
        return Tally(shard_ids << 32 | keys, counts, marks), chunk_ids


@dataclass(frozen=True)
class ChunkHashStats:
    """Corpus-wide statistics for the hashes in one chunk."""

    repeated: Tally
    shards: int

    def about(self, hashes: np.ndarray) -> tuple[np.ndarray, Tally]:
        """Return the indices, counts and minimum marks of the hashes that repeat in the corpus."""
        matches = pc.index_in(_keys(hashes, self.shards), pa.array(self.repeated.keys))
        entry_indices = matches.fill_null(-1).to_numpy()
        hash_indices = np.flatnonzero(entry_indices >= 0)
        return hash_indices, self.repeated[entry_indices[hash_indices]]


def _keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes >> 32) * num_shards >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def map_with_hash_counts(
    df: DataFrame,
    hashes_per_byte: float,
    extract_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_chunk: Callable[[pa.Table, ChunkHashStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Count hashes across `df`, then call `map_chunk` on each chunk with its hash statistics.

    `df` must have a non-null `text` column. `extract_hashes` returns a chunk's 64-bit hashes, at a
    rate of about `hashes_per_byte`, and a 32-bit mark for each.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    chunk_bytes = min(_BYTES_PER_CHUNK, _HASHES_PER_CHUNK / hashes_per_byte)
    keyed, total_bytes = _with_partition_key(df, chunk_bytes)
    num_chunks = max(parallelism, ceil(total_bytes / chunk_bytes))
    num_shards = max(
        parallelism, ceil(total_bytes * hashes_per_byte / _HASHES_PER_SHARD)
    )

    def count_chunk_hashes(key: tuple, chunk: pa.Table) -> pa.Table:
        release_memory()
        hashes, marks = extract_hashes(chunk)
        tally, _ = Tally(
            _keys(hashes, num_shards), np.ones(len(hashes), np.uint8), marks
        ).merged()
        return tally.to_blocks(np.full(len(tally.keys), key[0].as_py()))

    def merge_shard_counts(blocks: pa.Table) -> pa.Table:
        partial_counts, chunk_ids = Tally.from_blocks(blocks)
        totals, inverse = partial_counts.merged()
        is_repeated = (totals.counts > 1)[inverse]
        return totals[inverse[is_repeated]].to_blocks(chunk_ids[is_repeated])

    def finalize_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        release_memory()
        return map_chunk(
            chunk, ChunkHashStats(Tally.from_blocks(blocks)[0], num_shards)
        )

    by_chunk = keyed.select(
        *df.columns, pmod("ticket", num_chunks).alias("chunk")
    ).groupBy("chunk")
    hash_counts = (
        by_chunk.applyInArrow(count_chunk_hashes, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, _BLOCK_SCHEMA)
    )
    return by_chunk.cogroup(hash_counts.groupBy("chunk")).applyInArrow(
        finalize_chunk, schema
    )


def _with_partition_key(df: DataFrame, chunk_bytes: float) -> tuple[DataFrame, int]:
    """Add `ticket`, a uniform partition key stable across task retries; also return total bytes.

    The key is the row's hash. A row duplicated often enough to fill a chunk would cause skew, so
    each copy gets its own key and is materialized to keep that key stable.
    """
    hashed = df.withColumn("ticket", xxhash64(*df.columns))
    key_bytes = F.sum(octet_length("text") + _BYTES_PER_ROW)
    is_skewed = (count("ticket") > 1) & (key_bytes > chunk_bytes)
    key_stats = hashed.groupBy("ticket").agg(
        key_bytes.alias("load"), is_skewed.alias("crowds")
    )
    total_bytes, num_skewed = key_stats.agg(
        zeroifnull(F.sum("load")), count_if("crowds")
    ).first()
    if not num_skewed:
        return hashed, total_bytes
    flagged = join_lookup(
        hashed, key_stats.filter("crowds").drop("load"), ["ticket"], "left"
    )
    per_row_key = xxhash64(monotonically_increasing_id())
    rekeyed = materialize(flagged.filter("crowds").withColumn("ticket", per_row_key))
    return flagged.filter("crowds IS NULL").union(rekeyed), total_bytes
