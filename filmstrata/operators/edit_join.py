"""An exact edit distance join that shuffles input strings rather than candidate pairs.

Similar strings have similar lengths, so rows are grouped by (block, length). A right row goes to one
group, and a left row to each group that could contain a match. A group too large for one task is
split into tiles, one per combination of left and right partition. Each pair of rows shares at most
one tile, where segment filtering (`edit_kernels`) finds the matches and pipelines them downstream.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from filmstrata.operators import edit_kernels

cloudpickle.register_pickle_by_value(edit_kernels)

# Target size of each side of a tile, and the overhead added per row, both in characters.
_LETTERS_PER_PART = 2**24
_CHARS_PER_ROW = 32

_BLOCKING_KEYS = ["block", "length"]


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    comparisons_per_text: int = 64,
    distinct: bool = True,
) -> DataFrame:
    """Return all pairs of strings in the same block that are at most `max_edits` edits apart.

    Both inputs need `block` and `text` columns, plus a pass-through `tag`. Returns distinct
    (leftText, leftTag, rightText, rightTag, editDistance) rows. With `distinct=False`, returns one
    row per matching pair of input rows, which avoids shuffling the pairs.
    `comparisons_per_text` is the threshold for splitting a bucket; it only affects performance.
    """

    def prepare_side(df: DataFrame, side: str, max_length_diff: int) -> DataFrame:
        columns = (
            f"text AS {side}Text",
            f"tag AS {side}Tag",
            "length(text) AS ownLength",
        )
        lengths = f"sequence(greatest(ownLength - {max_length_diff}, 0), ownLength + {max_length_diff})"
        non_null = df.dropna(subset=["block", "text"]).selectExpr("block", *columns)
        return non_null.selectExpr("*", f"explode({lengths}) AS length")

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        yield from edit_kernels.find_close_pairs(tile, max_edits, comparisons_per_text)

    left_rows = prepare_side(left, "left", max_edits)
    right_rows = prepare_side(right, "right", 0)
    rows = left_rows.unionByName(right_rows, allowMissingColumns=True)
    output_template = rows.selectExpr(
        "leftText", "leftTag", "rightText", "rightTag", "int(NULL) editDistance"
    )
    tiles = _replicate_to_tiles(rows).groupBy(*_BLOCKING_KEYS, "leftPart", "rightPart")
    pairs = tiles.applyInArrow(match_tile, output_template.schema)
    return pairs.distinct() if distinct else pairs


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Hash-partition each side and replicate its rows across all partitions of the other side."""

    def partition_count_sql(side: str) -> str:
        total_chars = (
            f"sum(ownLength + {_CHARS_PER_ROW}) FILTER (WHERE {side}Text IS NOT NULL)"
        )
        return f"ceil({total_chars} / {_LETTERS_PER_PART}) AS {side}Parts"

    counts = rows.groupBy(*_BLOCKING_KEYS).agg(
        expr(partition_count_sql("left")), expr(partition_count_sql("right"))
    )
    rows = rows.join(
        broadcast(counts.filter("greatest(leftParts, rightParts) > 1")),
        _BLOCKING_KEYS,
        "left",
    )
    for side in ("left", "right"):
        num_partitions = f"coalesce({side}Parts, 1)"
        hash_partition = (
            f"array(pmod(xxhash64({side}Text, {side}Tag), {num_partitions}))"
        )
        partition_ids = expr(
            f"if({side}Text IS NULL, sequence(0, {num_partitions} - 1), {hash_partition})"
        )
        rows = rows.withColumn(f"{side}Part", explode(partition_ids)).drop(
            f"{side}Parts"
        )
    return rows
