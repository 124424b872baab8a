"""Exact substring deduplication using suffix arrays and the Burrows-Wheeler transform.

A window is `min_length` consecutive bytes of one document. A single task cannot index the whole
corpus, so identical windows are first co-located:

1. Each window is anchored by its minimizer (Roberts et al., 2004), a content-defined substring.
   If the anchor is unique in the corpus, so is the window.
2. Each repeated anchor gets a partition key (`home`), which identifies one of the pages it occurs
   on. Adjacent windows with the same key are shuffled as one text segment, and identical segments
   are deduplicated.
3. Windows with a hot (very frequent) anchor would skew that partition. They go through both steps
   again, using the whole window as the anchor.

Each task then builds a suffix array over its segments and finds the first occurrence of each
window with `suffixes.lcp_array`. Hashes are only used for partitioning; duplicates are identified
by comparing bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from filmstrata.llm import arrays
from filmstrata.llm.census import ChunkHashStats, map_with_hash_counts
from filmstrata.llm.frames import (
    nest_row,
    join_lookup,
    null_to_empty,
    eager_shuffle_cleanup,
    select_texts,
    unnest_with_text,
)
from filmstrata.llm.spans import let
from filmstrata.llm.suffixes import first_occurrences
from filmstrata.scratch import materialize_with_count

MIN_LENGTH = 100
HOT_ANCHOR_THRESHOLD = 64

_SECTION_BYTES = 2**18
_SHARD_BYTES = 2**19
_PAGE_BITS = 12
_CACHE_BLOCK = 2**15
_ANCHORS_PER_SEGMENT = 128
_SEGMENT_SCHEMA = (
    "doc bigint, twin int, start bigint, text binary, home bigint, crowded boolean"
)
_RUN_SCHEMA = "doc bigint, twin int, start bigint, end bigint"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) for each row of `docs`, treating text as UTF-8 bytes.

    A byte is removed if it falls in a window that also occurs earlier, either in a smaller doc_id
    or at a smaller offset in the same document. `spans` holds the maximal removed (start, end)
    ranges, and `kept` holds the remaining bytes, which may be cut mid-character. Anchors with more
    than `hot_threshold` occurrences are treated as hot; this affects performance, not the result.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Null doc_ids sort last, and different texts with the same doc_id are ordered by hash. Other
    columns are ignored, and empty input returns an empty result.
    """
    text = col("text").cast("binary")
    with_spans = _with_spans(
        select_texts(docs), col("doc_id"), text, min_length, hot_threshold
    )
    remaining_text = _remove_spans(text, col("spans")).alias("kept")
    return with_spans.select(
        "doc_id",
        F.length(text).cast("bigint").alias("n_bytes"),
        "spans",
        remaining_text,
    )


def strip_repeated_text(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Strip the spans found by `remove_repeats` from `docs`, preserving all rows and columns.

    Characters that only partly overlap a span are retained, so the text stays valid UTF-8. Fully
    duplicated text becomes empty, and null text stays null.
    """
    text = null_to_empty("row.text").cast("binary")
    spans = col("spans")
    with_spans = _with_spans(
        nest_row(docs),
        col("row.doc_id").cast("bigint"),
        text,
        min_length,
        hot_threshold,
    )
    remaining_text = _remove_spans(text, _align_to_char_boundaries(text, spans)).cast(
        "string"
    )
    return unnest_with_text(
        with_spans, when(size(spans) > 0, remaining_text).otherwise(col("row.text"))
    )


def _with_spans(
    df: DataFrame, doc_id: Column, text: Column, min_length: int, hot_threshold: int
) -> DataFrame:
    """Add a `spans` column with the byte ranges to remove from each row's binary `text`."""
    if min_length < 1:
        raise ValueError("A window needs at least one byte.")
    keyed = df.withColumns(
        {"doc": coalesce(doc_id, lit(2**63 - 1)), "twin": F.hash(text)}
    )
    texts = keyed.select("doc", "twin", text.alias("text"))
    with eager_shuffle_cleanup(df.sparkSession):
        segments, total_bytes = _find_candidate_segments(
            _split_into_sections(texts, min_length), min_length, hot_threshold
        )
        boundaries = _find_repeat_boundaries(
            segments, total_bytes // _SHARD_BYTES + 1, min_length
        )
        joined = join_lookup(keyed, boundaries, ["doc", "twin"], "left")
    return joined.withColumn(
        "spans", _removed_spans(coalesce("edges", array()), min_length)
    )


def _split_into_sections(texts: DataFrame, window_size: int) -> DataFrame:
    """Split long texts into overlapping sections so that exactly one contains each window."""
    last_start = F.length("text") - window_size
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(_SECTION_BYTES)))
    return texts.withColumn("start", explode(starts)).selectExpr(
        "doc",
        "twin",
        "bigint(start) AS start",
        f"substring(text, start + 1, {_SECTION_BYTES + window_size - 1}) AS text",
    )


def _find_candidate_segments(
    sections: DataFrame, window_size: int, hot_threshold: int
) -> tuple[DataFrame, int]:
    """Return segments covering all potentially duplicated windows, and their total byte size."""
    non_hot_bytes = F.sum(when(~col("crowded"), F.length("text")))
    partitioner = AnchorPartitioner(
        window_size, max(1, window_size // 3), hot_threshold
    )
    first_pass, first_bytes = materialize_with_count(
        _partition_by_anchor(sections, partitioner), non_hot_bytes
    )
    hot_segments = first_pass.filter("crowded").select(*sections.columns)
    second_pass, second_bytes = materialize_with_count(
        _partition_by_anchor(
            hot_segments, AnchorPartitioner(window_size, window_size, np.inf)
        ),
        non_hot_bytes,
    )
    return (
        first_pass.filter("NOT crowded").union(second_pass),
        first_bytes + second_bytes,
    )


@dataclass(frozen=True)
class AnchorPartitioner:
    """Partitions windows by `length`-byte anchors. Anchors seen over `crowd` times are hot."""

    window: int
    length: int
    crowd: float

    def occurrences(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each anchor and a hash identifying the page it occurs on."""
        data, offsets = arrays.flatten_bytes(chunk["text"])
        rows, starts, _, hashes = self._runs(data, offsets)
        pages = (chunk["start"].to_numpy()[rows] + starts - offsets[rows]) >> _PAGE_BITS
        doc_hashes = arrays.mix64(chunk["doc"].to_numpy().view(np.uint64))
        doc_hashes += chunk["twin"].to_numpy().view(np.uint32)
        return hashes, arrays.mix64(doc_hashes[rows] + pages.view(np.uint64)).astype(
            np.uint32
        )

    def stretches(self, chunk: pa.Table, hash_stats: ChunkHashStats) -> pa.Table:
        """Merge adjacent windows with repeated anchors and the same partition key into segments."""
        data, offsets = arrays.flatten_bytes(chunk["text"])
        runs = self._runs(data, offsets)
        repeated, stats = hash_stats.about(runs[-1])
        rows, starts, ends, hashes = (column[repeated] for column in runs)
        partition_keys = np.where(
            stats.counts > self.crowd, -1, stats.marks.astype(np.int64)
        )
        # Content-defined chunking lets near-duplicates share their identical segments.
        is_split = (hashes % _ANCHORS_PER_SEGMENT == 0) & (partition_keys >= 0)
        is_start = (
            is_split
            | arrays.change_mask(rows)
            | arrays.change_mask(partition_keys)
            | (starts != np.roll(ends, 1))
        )
        rows, starts, partition_keys = (
            rows[is_start],
            starts[is_start],
            partition_keys[is_start],
        )
        stops = ends[np.roll(is_start, -1)] + self.window - 1
        content = data.tobytes()
        texts = [
            content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.table(
            {
                "doc": chunk["doc"].take(rows),
                "twin": chunk["twin"].take(rows),
                "start": chunk["start"].to_numpy()[rows] + starts - offsets[rows],
                "text": pa.array(texts, pa.binary()),
                "home": partition_keys,
                "crowded": partition_keys < 0,
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, start, end and anchor hash of each run of windows sharing an anchor."""
        packed_bytes = arrays.sliding_uint64(data)
        anchors = self._minimizers(packed_bytes)
        row_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(anchors)] = arrays.change_mask(anchors)
        is_boundary[offsets] = is_boundary[row_ends] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.repeat(
            np.arange(len(row_ends)), np.diff(bounds.searchsorted(offsets))
        )
        within_row = bounds[:-1] < row_ends[rows]
        starts = bounds[:-1][within_row]
        positions = anchors[starts].astype(np.int64)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, self.length, 8):
            hashes ^= hashes >> 29
            hashes += packed_bytes[offset:][positions] << 8 * max(
                0, offset + 8 - self.length
            )
            hashes *= arrays.HASH_MULTIPLIER
        return rows[within_row], starts, bounds[1:][within_row], arrays.mix64(hashes)

    def _minimizers(self, packed_bytes: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: the leftmost with the smallest prefix hash."""
        num_windows = max(0, len(packed_bytes) - self.window + 1)
        num_candidates = self.window - self.length + 1
        anchors = np.empty(num_windows, np.uint32)
        for start in range(0, num_windows, _CACHE_BLOCK):
            stop = min(start + _CACHE_BLOCK, num_windows) + num_candidates - 1
            minima = (
                (packed_bytes[start:stop] << 8 * max(0, 8 - self.length))
                * arrays.HASH_MULTIPLIER
                >> 32
                << 32
            )
            minima |= np.arange(start, stop, dtype=np.uint64)
            covered = 1
            while step := min(covered, num_candidates - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            anchors[start : start + _CACHE_BLOCK] = minima
        return anchors


def _partition_by_anchor(
    sections: DataFrame, partitioner: AnchorPartitioner
) -> DataFrame:
    density = 2 / (partitioner.window - partitioner.length + 2)
    return map_with_hash_counts(
        sections,
        density,
        partitioner.occurrences,
        partitioner.stretches,
        _SEGMENT_SCHEMA,
    )


def _find_repeat_boundaries(
    segments: DataFrame, num_shards: int, window_size: int
) -> DataFrame:
    """Return (doc, twin, edges), with the alternating start and end offsets of duplicate runs.

    Offsets refer to window starts. Duplicates are the candidate windows that are not first
    occurrences, so the state toggles wherever an odd number of candidate and first-occurrence
    runs start or end.
    """
    first_runs = (
        segments.groupBy("home", "text")
        .agg(F.min(struct("doc", "twin", "start")).alias("earliest"))
        .select("earliest.*", "text", (col("home") % num_shards).alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _first_occurrence_runs(shard, window_size), _RUN_SCHEMA
        )
    )
    candidates = segments.withColumn(
        "end", expr(f"start + length(text) - {window_size - 1}")
    )
    events = candidates.selectExpr(
        "doc", "twin", "stack(2, start, 1, end, 2) AS (at, kind)"
    ).union(
        first_runs.selectExpr("doc", "twin", "stack(2, start, 4, end, 8) AS (at, kind)")
    )
    return (
        events.repartition("doc", "twin")
        .groupBy("doc", "twin", "at")
        .agg(bit_count(bit_or("kind")).alias("kinds"))
        .filter("kinds % 2 = 1")
        .groupBy("doc", "twin")
        .agg(sort_array(collect_list("at")).alias("edges"))
    )


def _first_occurrence_runs(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of window starts that are first occurrences in the shard's segments."""
    shard = shard.sort_by([(name, "ascending") for name in ("doc", "twin", "start")])
    data, offsets = arrays.flatten_bytes(shard["text"])
    starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    positions = first_occurrences(data, starts, window_size)
    rows = np.repeat(np.arange(len(shard)), np.diff(positions.searchsorted(offsets)))
    is_start = arrays.change_mask(
        positions - np.arange(len(positions))
    ) | arrays.change_mask(rows)
    rows = rows[is_start]
    shift = shard["start"].to_numpy()[rows] - offsets[rows]
    bounds = {
        "start": positions[is_start] + shift,
        "end": positions[np.roll(is_start, -1)] + 1 + shift,
    }
    return pa.table(
        {"doc": shard["doc"].take(rows), "twin": shard["twin"].take(rows)} | bounds
    )


def _removed_spans(boundaries: Column, window_size: int) -> Column:
    """Convert runs of duplicate windows to byte spans, merging adjacent or overlapping spans."""

    def merge_runs(bounds: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(
                get(bounds, i + 1) - get(bounds, i) >= window_size, lit(True)
            )

        starts = F.filter(bounds, lambda _, i: (i % 2 == 0) & has_gap_after(i - 1))
        ends = F.filter(bounds, lambda _, i: (i % 2 == 1) & has_gap_after(i))
        return zip_with(
            starts,
            ends,
            lambda a, b: struct(a.alias("start"), (b + window_size - 1).alias("end")),
        )

    return let(boundaries, merge_runs)


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink each span to the UTF-8 characters it fully covers."""

    def align_spans(data: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            positions = sequence(offset, offset + 3 * step)
            return F.filter(positions, lambda pos: ~_is_continuation_byte(data, pos))[0]

        def shrink_span(span: Column) -> Column:
            start = find_boundary(span["start"], 1)
            end = find_boundary(span["end"], -1)
            return struct(start.alias("start"), end.alias("end"))

        return F.filter(
            transform(spans, shrink_span), lambda span: span["start"] < span["end"]
        )

    return let(text, align_spans)


def _is_continuation_byte(data: Column, offset: Column) -> Column:
    return substr(data, offset.cast("int") + 1, lit(1)).between(b"\x80", b"\xbf")


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"].cast("array<int>"))
        ends = concat(spans["start"].cast("array<int>"), array(F.length(data)))
        parts = zip_with(
            starts, ends, lambda a, b: substr(data, a + 1, b - a).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return let(text, concat_gaps)
