"""Global ordering operators: sorting, top-k, row numbers, running totals and medians."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.building import complex_literal
from filmstrata.operators.joins import null_safe_join
from filmstrata.scratch import checkpoint_partitions, staged

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1

# Spark pads output file numbers to five digits; beyond that, names do not sort in partition order.
_MAX_ORDERED_PARTITIONS = 100_000


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally. Nulls come first in ascending keys and last in descending ones."""
    return df.orderBy(*order_by)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`. Each task keeps `k` rows, avoiding a full sort."""
    return sort_rows(df, order_by).limit(k)


def preview(df: DataFrame, rows: int = 100) -> DataFrame:
    """Return up to `rows` arbitrary rows for manual inspection."""
    return df.limit(rows)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    recompute: bool = False,
) -> DataFrame:
    """Sort globally and prepend a 1-based row number column.

    Each sorted partition numbers its own rows, offset by the row counts of the preceding
    partitions. The result preserves this partitioning, so it is written in order.

    A sort reads its input twice, first to sample it, so `df` is materialized during the sort.
    `recompute` skips that copy, which is faster when little work follows the last shuffle.
    """
    rows = _sorted_partitions(df, order_by, recompute)
    row_number = _partition_offset(rows, lit(1)) + col("_index") + 1
    return rows.select(row_number.alias(output_column), *df.columns)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
    recompute: bool = False,
) -> DataFrame:
    """Append the inclusive running total of the integer `value_column`, ordered by `order_by`.

    See `with_global_row_number` for `recompute`.
    """
    rows = _sorted_partitions(df, order_by, recompute)
    partition_running_total = F.sum(value_column).over(
        Window.partitionBy("_part").orderBy("_index")
    )
    running_total = _partition_offset(rows, value_column) + partition_running_total
    return rows.select(*df.columns, running_total.alias(output_column))


def _sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str], recompute: bool
) -> DataFrame:
    """Sort and checkpoint, adding each row's partition id (`_part`) and index in it (`_index`)."""
    # A tie-breaker lets a long run of equal sort keys span partitions. A retried task may receive
    # its rows in a different order, so unmaterialized rows use only the partition id.
    sort_keys = [*order_by, "_tie"]
    if recompute:
        return _checkpoint_sorted(
            df.withColumn("_tie", spark_partition_id()), sort_keys
        )
    with staged(
        df.withColumn("_tie", monotonically_increasing_id()), df.sparkSession
    ) as rows:
        return _checkpoint_sorted(rows, sort_keys)


def _checkpoint_sorted(rows: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    if (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_PARTITIONS
    ):
        rows = rows.repartitionByRange(
            _MAX_ORDERED_PARTITIONS, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        rows = sort_rows(rows, sort_keys)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint_partitions(
        rows.withColumns({"_part": spark_partition_id(), "_index": row_index})
    )


def _partition_offset(rows: DataFrame, value_column: Column | str) -> Column:
    totals = dict(rows.groupBy("_part").agg(F.sum(value_column)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(complex_literal(list(offsets), "array<bigint>"), "_part")


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact `median` of non-null values per key, without collecting a group in one task.

    Distinct values are counted and sorted globally, and a running total locates each group's
    midpoint. The result also includes the group's row count (`rows`) and the cumulative row
    count up to and including the group (`rowsUpTo`).
    """
    counts = df.groupBy(*keys, value_column).agg(row_count("rows"))
    cumulative_counts = with_running_total(
        counts, [*keys, value_column], "rows", "upTo", recompute=True
    )
    non_null_count = F.sum(when(isnotnull(value_column), col("rows")))
    # Nulls sort first, so non-null values end each group. The midpoint may fall between two values.
    midpoints = cumulative_counts.groupBy(*keys).agg(
        (2 * F.max("upTo") - non_null_count + 1).alias("twiceMiddle")
    )
    spans_midpoint = expr("twiceMiddle BETWEEN 2 * (upTo - rows) + 1 AND 2 * upTo + 1")
    return (
        null_safe_join(cumulative_counts, midpoints, keys, "inner")
        .groupBy(*keys)
        .agg(
            avg(when(spans_midpoint, col(value_column))).alias("median"),
            F.sum("rows").alias("rows"),
            F.max("upTo").alias("rowsUpTo"),
        )
    )
