"""Table storage jobs: compaction, schema-enforced writes, copies and sorted exports."""

from collections.abc import Iterable
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, inline, lit, struct

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.ordering import with_global_row_number
from filmstrata.operators.schema import union_by_name
from filmstrata.session import run_concurrently
from filmstrata.sources.warehouse import SchemaChangeError, Warehouse, compact_files

TARGET_FILE_BYTES = 128 * 2**20


class Write(NamedTuple):
    """The rows to write to a table and whether a schema change is allowed."""

    rows: DataFrame
    may_change_schema: bool = False


def max_file_count(size_in_bytes: int, lower_bound: int = 4) -> int:
    """Return the maximum number of data files for a table of the given size."""
    return max(lower_bound, ceil(size_in_bytes / TARGET_FILE_BYTES))


def compact_table(
    warehouse: Warehouse, df: DataFrame, table: str, max_files: int
) -> DataFrame:
    """Write `df` unchanged to at most `max_files` data files and return the stored table."""
    return warehouse.replace(compact_files(df, max_files), table)


def apply_writes(
    warehouse: Warehouse, table: str, writes: Iterable[Write]
) -> DataFrame:
    """Apply writes to a table in order, skipping any that are rejected for changing the schema.

    Returns (step, accepted, columnCount, rowCount), describing the stored table after each write.
    """
    outcomes = []
    for step, write in enumerate(writes, start=1):
        write_fn = warehouse.replace if write.may_change_schema else warehouse.overwrite
        try:
            write_fn(write.rows, table)
            accepted = True
        except SchemaChangeError:
            accepted = False
        stored_df = warehouse.read(table)
        outcomes.append(
            stored_df.agg(
                lit(step).alias("step"),
                lit(accepted).alias("accepted"),
                lit(len(stored_df.columns)).alias("columnCount"),
                row_count("rowCount"),
            )
        )
    return union_by_name(outcomes)


def copy_tables(source: Warehouse, target: Warehouse, tables: Iterable[str]) -> None:
    """Copy tables from `source` to `target` in the target's format, leaving `source` unchanged."""
    run_concurrently(
        source.spark, [partial(target.replace, source.read(t), t) for t in tables]
    )


def compare_tables(
    left: Warehouse, right: Warehouse, tables: Iterable[str]
) -> DataFrame:
    """Return (table_name, table_format, row_count, unmatched_rows) per table and warehouse.

    Unmatched rows are those missing from the other warehouse. The comparison is null-safe and
    counts duplicates. Raises `SchemaChangeError` if a table's columns or types differ.
    """
    comparisons = []
    for table in tables:
        dfs = left.read(table), right.read(table)
        if dfs[0].dtypes != dfs[1].dtypes:
            raise SchemaChangeError(
                f"{table} has {dfs[0].dtypes}, but also {dfs[1].dtypes}."
            )
        tagged_dfs = (
            df.selectExpr("struct(*) AS row", f"{n} AS side")
            for n, df in enumerate(dfs)
        )
        counts = (expr(f"count_if(side = {side}) AS n{side}") for side in (0, 1))
        totals = (
            struct(
                lit(table).alias("table_name"),
                lit(warehouse.stored_format(table)).alias("table_format"),
                expr(f"zeroifnull(sum(n{side})) AS row_count"),
                expr(f"zeroifnull(sum(n{side} - least(n0, n1))) AS unmatched_rows"),
            )
            for side, warehouse in enumerate((left, right))
        )
        summary = (
            union_by_name(tagged_dfs)
            .groupBy("row")
            .agg(*counts)
            .agg(array(*totals).alias("both"))
        )
        comparisons.append(summary.select(inline("both")))
    return union_by_name(comparisons)


def export_movie_list(gold: DataFrame, path: str) -> DataFrame:
    """Write all movies, numbered by year and then descending rating, to the new directory `path`.

    The Parquet files preserve the sort order when read in file name order. Returns a scan of them.
    """
    movies = gold.select("releaseYear", "imdbRating", "imdbVotes", "title", "catalogId")
    sort_keys = [
        "releaseYear",
        desc("imdbRating"),
        desc("imdbVotes"),
        "title",
        "catalogId",
    ]
    numbered_df = with_global_row_number(movies, sort_keys, "position", recompute=True)
    numbered_df.write.parquet(path)
    return gold.sparkSession.read.schema(numbered_df.schema).parquet(path)
