"""Delivery audits to run before or alongside a load. `files` holds (path, content) rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    array_union,
    bool_or,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    startswith,
    struct,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.building import complex_literal
from filmstrata.functions.csv_text import header_fields
from filmstrata.functions.names import camel_name_of, safe_name_of
from filmstrata.operators.joins import left_enrich
from filmstrata.plans.layout import LAYOUT, Layout, filter_by_family, with_family
from filmstrata.scratch import materialize
from filmstrata.sources.csv_files import (
    clashing_headers,
    first_sections,
    split_into_chunks,
    with_fields,
    with_header,
)


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter("endswith(path, '.csv')")


def header_names(files: DataFrame) -> DataFrame:
    """Return each header field's sanitized and camelCase names, file count and collision count."""
    field_counts = (
        with_header(_filter_csv_files(first_sections(files)))
        .withColumn("clashing", clashing_headers())
        .withColumn("rawName", explode(array_distinct("header")))
        .groupBy("rawName")
        .agg(
            row_count("files"),
            expr("count_if(array_contains(clashing, rawName)) AS clashFiles"),
        )
    )
    return (
        field_counts.withColumn("safeName", safe_name_of("rawName"))
        .withColumn("camelName", camel_name_of("safeName"))
        .select("rawName", "safeName", "camelName", "files", "clashFiles")
    )


def csv_record_audit(files: DataFrame) -> DataFrame:
    """Count records per file that span lines or have fewer or more fields than the header."""
    csv_files = _filter_csv_files(files).withColumn(
        "headerFields", size(header_fields("content"))
    )
    # Rebalance before splitting fields to avoid skew from a single very large file.
    records = with_fields(
        split_into_chunks(csv_files).hint("rebalance"), keep_empty=True
    )
    return (
        records.withColumn("width", array_size("fields"))
        .groupBy("path", "headerFields")
        .agg(
            expr("count(record) AS records"),
            expr("count_if(width < headerFields) AS shortRecords"),
            expr("count_if(width > headerFields) AS longRecords"),
            expr("count_if(contains(record, chr(10))) AS multiLineRecords"),
        )
    )


def landing_completeness(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """List the paths absent from a delivery ('missing') and those that no job reads ('ignored').

    Yearly files are expected only for deliveries with at least one file in the ratings folder.
    """
    classified_files = with_family(first_sections(files), layout)
    ignored_files = classified_files.filter(isnull("family"))

    ratings_folder = layout.merged.pattern.partition("{year}")[0]
    catalog_paths = [path for family in layout.catalog for path in family.files]
    all_paths = [path for family in layout for path in family.files]
    has_ratings = bool_or(startswith("relativePath", lit(ratings_folder)))
    expected_paths = when(
        has_ratings, complex_literal(all_paths, "array<string>")
    ).otherwise(complex_literal(catalog_paths, "array<string>"))
    actual_paths = collect_set(when(isnotnull("family"), col("relativePath")))
    missing_files = (
        classified_files.groupBy("delivery")
        .agg(array_except(expected_paths, actual_paths).alias("absent"))
        .withColumn("relativePath", explode("absent"))
        .withColumn("path", concat_ws("/", "delivery", "relativePath"))
    )
    return missing_files.selectExpr(
        "path", "delivery", "'missing' AS problem"
    ).unionByName(ignored_files.selectExpr("path", "delivery", "'ignored' AS problem"))


def header_drift(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Count the deliveries where each column was added, dropped or moved since the prior year."""
    year_window = Window.partitionBy("delivery", "family").orderBy("fileYear")
    previous_keys = first("keys").over(year_window.rangeBetween(-1, -1))
    column_positions = (
        with_header(filter_by_family(first_sections(files), layout.ratings))
        .select("family", "fileYear", "keys", previous_keys.alias("previousKeys"))
        .withColumn("columnName", explode(array_union("keys", "previousKeys")))
        .withColumn("now", expr("array_position(keys, columnName)"))
        .withColumn("before", expr("array_position(previousKeys, columnName)"))
    )
    change_type = expr(
        "CASE WHEN before = 0 THEN 'added' WHEN now = 0 THEN 'dropped' ELSE 'moved' END"
    )
    return (
        column_positions.filter("now <> before")
        .groupBy("family", "fileYear", "columnName", change_type.alias("change"))
        .agg(row_count("deliveries"))
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Find byte-for-byte duplicates of earlier archives: (archiveId, firstArchiveId, bytes).

    Their rows are loaded into bronze twice. Only digests are shuffled, and contents are read once.
    """
    digests = materialize(
        archives.selectExpr(
            "archive_id AS archiveId",
            "received_at",
            "sha2(content, 256) AS digest",
            "bigint(length(content)) AS bytes",
        )
    )
    first_id = min_by("archiveId", struct("received_at", "archiveId")).alias(
        "firstArchiveId"
    )
    return (
        left_enrich(digests, digests.groupBy("digest").agg(first_id), ["digest"])
        .filter("archiveId <> firstArchiveId")
        .select("archiveId", "firstArchiveId", "bytes")
    )
