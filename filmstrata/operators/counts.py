"""Row count reconciliation and heavy hitter detection."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    struct,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.schema import union_labelled


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row per table, including empty tables."""
    counts = {name: df.agg(row_count("row_count")) for name, df in tables.items()}
    return union_labelled(counts, "table_name")


def reconcile_counts(raw_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Compare two (dataset, count) tables and return (dataset, rawRows, storedRows, removedRows)."""
    return (
        raw_counts.toDF("dataset", "rawRows")
        .join(stored_counts.toDF("dataset", "storedRows"), "dataset", "full")
        .fillna(0)
        .withColumn("removedRows", expr("rawRows - storedRows"))
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return (value, total, occurrences) for values making up at least `min_share` of a column.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives. A
    second scan counts the candidates exactly and groups all other values together, so the long
    tail is never shuffled. Nulls are excluded.
    """
    values = filter_not_null(df, column).select(col(column).alias("value"))
    candidates = values.freqItems(["value"], 1 / ceil(2 / min_share)).first()[0]
    candidate_or_null = when(col("value").isin(candidates), col("value"))
    counts = values.groupBy(candidate_or_null.alias("value")).agg(
        row_count("occurrences")
    )
    summary = counts.agg(
        F.sum("occurrences").alias("total"),
        collect_list(struct("value", "occurrences")).alias("nominees"),
    )
    return (
        summary.select("total", inline("nominees"))
        .filter(isnotnull("value") & (col("occurrences") / col("total") >= min_share))
        .select("value", "total", "occurrences")
    )
