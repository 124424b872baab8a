"""Deduplication and top-N selection by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    negative,
    row_number,
    spark_partition_id,
    struct,
)

from filmstrata.functions.building import built_once

_STREAM_SALT_BUCKETS = 128


@dataclass(frozen=True)
class Preference:
    """A row ranking: descending by the numeric columns in `highest`, then ascending by `lowest`.

    Nulls always rank last.
    """

    highest: tuple[str, ...] = ()
    lowest: tuple[str, ...] = ()

    def then_lowest(self, *columns: str) -> "Preference":
        """Return a copy with `columns` appended as ascending tie-breakers."""
        return Preference(self.highest, self.lowest + columns)

    @built_once
    def sort_order(self) -> tuple[Column, ...]:
        """Return the sort keys that put the top-ranked row first."""
        return (*map(desc_nulls_last, self.highest), *map(asc_nulls_last, self.lowest))

    @built_once
    def rank_key(self) -> Column:
        """Return a struct that is smallest for the top-ranked row, for use in aggregates.

        Each column contributes a null flag and its value. Columns in `highest` are negated.
        """
        values = [*(negative(name).alias(name) for name in self.highest), *self.lowest]
        return struct(*(field for value in values for field in (isnull(value), value)))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    preference: Preference,
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Keep the top `n` rows per key, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot key sends at most `n` rows from
    each input partition. Null keys form their own group.
    """
    window = Window.partitionBy(*keys).orderBy(*preference.sort_order())
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def best_per_key(
    df: DataFrame, keys: Sequence[str], preference: Preference
) -> DataFrame:
    """Keep the top-ranked row per key. Columns unused downstream are pruned from the scan."""
    return top_per_key(df, keys, preference, 1, "_place").drop("_place")


def first_per_group(
    df: DataFrame, keys: Sequence[str], preference: Preference
) -> DataFrame:
    """Like `best_per_key`, but computed as an aggregate, with the other columns as tie-breakers.

    This also works on streams. Spark knows the result is unique by `keys`, so it can eliminate
    a left join to the result when none of its columns are used.
    """
    used_columns = {*keys, *preference.highest, *preference.lowest}
    total_order = preference.then_lowest(
        *(name for name in df.columns if name not in used_columns)
    )
    best = df.groupBy(*keys).agg(F.min(total_order.rank_key()).alias("_best"))
    restored_signs = {name: negative(name) for name in preference.highest}
    return best.select(*keys, "_best.*").withColumns(restored_signs).select(*df.columns)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, emitting one row when a key is first seen.

    Streaming deduplication has no map-side partial step. A salted pass first deduplicates hot
    keys across many tasks, so the final unsalted pass sees a bounded number of rows per key.
    """
    salted = stream.withColumn("_salt", spark_partition_id() % _STREAM_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(list(keys)).drop("_salt")
    )
