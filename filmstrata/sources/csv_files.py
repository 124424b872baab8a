"""Read CSV files, parsing each according to its own header.

A DataFrame of (path, content) rows scales to any number of files: `with_header` and the functions
below it parse them all in one scan. All loads use this approach; `csv_scan` applies it to a single
file.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from math import ceil
from urllib.parse import unquote, urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    arrow_udf,
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    transform,
    url_decode,
)

from filmstrata.folders import Folder
from filmstrata.functions.building import complex_literal
from filmstrata.functions.csv_text import data_records, header_fields, record_fields
from filmstrata.functions.names import safe_name_of
from filmstrata.operators.schema import sanitize_names, union_by_name
from filmstrata.scratch import checkpoint_partitions, materialize_with_count
from filmstrata.session import run_concurrently
from filmstrata.sources import sections

cloudpickle.register_pickle_by_value(sections)

_MAX_WHOLE_BYTES = 64 * 2**20
_RECORDS_PER_CHUNK = 64
_SECTIONS_PER_TASK = 4


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a '.csv' file as string columns with sanitized names, in parallel if it is large."""
    file_df = read_csv_folder(spark, path)
    [header] = first_sections(file_df).select(header_fields("content")).first() or [[]]
    columns = (
        expr(f"nullif(get(fields, {i}), '')").alias(name)
        for i, name in enumerate(header)
    )
    return sanitize_names(with_fields(split_into_chunks(file_df)).select(*columns))


def csv_scan_by_year(
    spark: SparkSession, pattern: str, years: Iterable[int]
) -> DataFrame:
    """Read the file at `pattern` for each {year}, add `fileYear` and union by column name.

    A missing file raises an error.
    """

    def read_year(year: int) -> DataFrame:
        df = csv_scan(spark, pattern.replace("{year}", str(year)))
        return df.withColumn("fileYear", lit(year))

    return union_by_name(
        run_concurrently(spark, [partial(read_year, year) for year in years])
    )


def read_csv_folder(
    spark: SparkSession, root: str, max_whole_bytes: int = _MAX_WHOLE_BYTES
) -> DataFrame:
    """Recursively read the non-empty '.csv' files under `root` as (path, section, content).

    Paths are relative to `root`. Content is decoded as UTF-8, with a replacement character for
    invalid bytes. Files larger than `max_whole_bytes` are split into sections numbered from 0, each
    with the header and a subset of the records. Splitting does not affect downstream results.
    """
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    uri = col("_metadata.file_path")
    is_large = col("_metadata.file_size") > max_whole_bytes
    encoded_path = regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", "")
    absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    prefix = unquote(urlsplit(Folder(spark, root).uri).path).rstrip("/") + "/"
    path = substr(absolute_path, lit(len(prefix) + 1)).alias("path")

    df = files.filter(~is_large).select(path, expr("0L AS section"), "content")
    large_files = files.filter(is_large).select(path, uri.alias("uri"))
    if not large_files.isEmpty():
        df = df.unionByName(_split_into_sections(large_files, max_whole_bytes // 8 + 1))
    return df.withColumn("content", make_valid_utf8(col("content").cast("string")))


def _split_into_sections(large_files: DataFrame, size: int) -> DataFrame:
    """Find each file's split offsets in one sequential pass, then read the sections in parallel."""
    schema = "path string, uri string, section bigint, bounds array<bigint>"
    splits, num_splits = materialize_with_count(
        large_files.mapInArrow(partial(sections.plan_sections, size=size), schema),
        count("section"),
    )
    repartitioned = checkpoint_partitions(
        splits.repartition(ceil(num_splits / _SECTIONS_PER_TASK))
    )
    content = arrow_udf(sections.read_sections, "binary")("uri", "bounds")
    return repartitioned.select("path", "section", content.alias("content"))


def with_empty_files(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Add rows for the empty files at `paths`, which Spark skips, so they don't appear missing."""
    return files.union(paths.selectExpr("*", "0L", "''"))


def first_sections(files: DataFrame) -> DataFrame:
    """Return the first section of each file, for jobs that only need the header."""
    return files.filter("section = 0") if "section" in files.columns else files


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's raw (`header`), sanitized (`names`) and lowercased (`keys`) column names."""
    return (
        files.withColumn("header", header_fields("content"))
        .withColumn("names", transform("header", safe_name_of))
        .withColumn("keys", transform("names", lower))
    )


def has_header_collision() -> Column:
    """Check whether a file has duplicate normalized column names. Requires `with_header`."""
    return F.size(array_distinct("keys")) < F.size("keys")


def clashing_headers() -> Column:
    """Return a file's header fields whose normalized names collide. Requires `with_header`."""

    def is_duplicate(_: Column, position: Column) -> Column:
        return F.size(array_remove("keys", get("keys", position))) < F.size("keys") - 1

    return F.filter("header", is_duplicate)


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Replace `content` with `records`, a small array of raw records, emitting one row per chunk.

    This keeps rows small and lets a shuffle distribute a large file across many tasks. A file
    with no records still produces one row.
    """
    starts = f"sequence(1, greatest(size(records), 1), {_RECORDS_PER_CHUNK})"
    chunks = (
        f"transform({starts}, start -> slice(records, start, {_RECORDS_PER_CHUNK}))"
    )
    records_df = files.withColumn("records", data_records("content")).drop("content")
    return records_df.withColumn("records", explode(expr(chunks)))


def with_column_indexes(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the `indexes` of `columns` in each file, or -1 if absent. Requires `with_header`."""
    column_keys = complex_literal(
        [column.lower() for column in columns], "array<string>"
    )
    indexes = transform(
        column_keys, lambda key: (array_position("keys", key) - 1).cast("int")
    )
    return files.withColumn("indexes", indexes)


def with_fields(chunks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the output of `split_into_chunks` into one row per `record` and parse its `fields`.

    With `keep_empty`, a file with no records produces one row with nulls in both columns.
    """
    records = (explode_outer if keep_empty else explode)("records")
    return chunks.withColumn("record", records).withColumn(
        "fields", record_fields("record")
    )


def field_values(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column to an expression for its value, which is null if empty or absent.

    Requires `with_column_indexes` and `with_fields`.
    """
    return {
        column: expr(f"nullif(get(fields, indexes[{position}]), '')")
        for position, column in enumerate(columns)
    }


def extra_field_values() -> Column:
    """Return the values not selected by `field_values` as a map keyed by sanitized name.

    Requires `with_column_indexes` and `with_fields`.
    """
    entries = (
        "transform(names, (name, at) -> struct(name, nullif(get(fields, at), '')))"
    )
    extra_entries = f"filter({entries}, (entry, at) -> NOT array_contains(indexes, at))"
    return expr(f"if(fields IS NULL, NULL, map_from_entries({extra_entries}))")
