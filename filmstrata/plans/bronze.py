"""Bronze layer: ingest CSV records unmodified into raw string tables with lineage columns."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from filmstrata.folders import Folder
from filmstrata.functions.aggregates import row_count
from filmstrata.functions.building import complex_literal
from filmstrata.functions.names import camel_name
from filmstrata.operators.counts import table_row_counts
from filmstrata.operators.schema import add_lineage, conform_columns
from filmstrata.plans.layout import LAYOUT, FileFamily, Layout, filter_by_family
from filmstrata.plans.silver import RawTables
from filmstrata.scratch import materialize, materialize_with_count
from filmstrata.session import run_concurrently
from filmstrata.sources import csv_files
from filmstrata.sources.warehouse import Warehouse, compact_files

REJECTIONS_TABLE = "audit.rejected_files"

MAX_COLUMNS = 10_000

_LINEAGE_KEYS = {"fileyear", "ingestiondate", "source", "filename"}
_LOAD_LABEL_PREFIX = "load."

logger = logging.getLogger(__name__)


class InvalidDeliveryError(ValueError):
    """A single-delivery load found a missing or rejected file."""


class IncompleteLoadError(RuntimeError):
    """An interrupted load left the raw tables inconsistent."""


class IngestionPlan(NamedTuple):
    """The lazily parsed raw rows for each file family, and the rejected files."""

    rows: dict[FileFamily, DataFrame]
    rejections: DataFrame


def plan_ingestion(
    files: DataFrame,
    families: Sequence[FileFamily] = LAYOUT,
    own_spelling: bool = False,
) -> IngestionPlan:
    """Validate the header of each (path, content) row in `files` and plan the raw tables.

    Columns are matched by name. All of a delivery's files for a family are skipped if any is
    missing or has a header collision. They are also skipped if the tables would exceed
    `MAX_COLUMNS` columns and they contribute the rarest ones. Rejections have the schema (family,
    delivery, fileName, reason, clashingHeaders), with the headers as a JSON array.

    With `own_spelling`, a source column name such as `personId` replaces the expected `person_id`.
    """
    headers = csv_files.with_header(
        filter_by_family(csv_files.first_sections(files), families)
    )
    checks, has_rejections = materialize_with_count(
        _check_deliveries(headers, families), count_if(F.size("problems") > 0)
    )
    rejections, accepted = _explode_rejections(checks), checks.filter(
        "size(problems) = 0"
    )
    ranked_columns = _rank_column_names(accepted).take(MAX_COLUMNS + 1)
    if len(ranked_columns) > MAX_COLUMNS:
        over_limit, has_rejections = (
            materialize(_column_limit_rejections(accepted)),
            True,
        )
        rejections = rejections.unionByName(over_limit, allowMissingColumns=True)
        ranked_columns = _rank_column_names(
            accepted.join(over_limit, ["family", "delivery"], "anti")
        ).collect()
    if has_rejections:
        # Materialize the rejections so the optimizer can tell they are small enough to broadcast.
        rejections = materialize(rejections)
        logger.warning("Some files are not loaded; see the table %s.", REJECTIONS_TABLE)

    def plan_table(family: FileFamily) -> DataFrame:
        family_files = filter_by_family(files, [family])
        family_files = (
            family_files.join(rejections, ["family", "delivery"], "anti")
            if has_rejections
            else family_files
        )
        source_columns = [
            row.spelling for row in ranked_columns if row.family == family.name
        ]
        return _parse_raw_rows(
            family_files, family, _table_columns(family, source_columns, own_spelling)
        )

    raw_dfs = run_concurrently(
        files.sparkSession, [partial(plan_table, family) for family in families]
    )
    return IngestionPlan(dict(zip(families, raw_dfs, strict=True)), rejections)


def load_deliveries(
    warehouse: Warehouse, files: DataFrame, families: Sequence[FileFamily] = LAYOUT
) -> DataFrame:
    """Replace the raw tables of `families` via `plan_ingestion`; write and return rejections."""
    return _commit_load(warehouse, plan_ingestion(files, families))


def load_folder(
    warehouse: Warehouse,
    folder: str,
    families: Sequence[FileFamily] = LAYOUT,
    lenient: bool = False,
) -> DataFrame:
    """Replace the raw tables with the single delivery in `folder` and return its files.

    There is no other delivery to fall back on, so a missing or rejected file raises before any
    table is written. If `lenient`, that family's table is left empty instead.
    """
    spark = warehouse.spark
    delivery = Folder(warehouse.spark, folder).path.rpartition("/")[2]
    paths = [path for family in families for path in family.files]
    sizes = {path: Folder(spark, f"{folder}/{path}").size_in_bytes() for path in paths}
    if not lenient and (
        missing := [path for path, size in sizes.items() if size is None]
    ):
        raise InvalidDeliveryError(f"{folder} lacks {', '.join(missing)}.")
    empty_paths = complex_literal(
        [path for path, size in sizes.items() if size == 0], "array<string>"
    )
    files = csv_files.with_empty_files(
        csv_files.read_csv_folder(spark, folder),
        spark.range(1).select(explode(empty_paths)),
    ).withColumn("path", concat(lit(f"{delivery}/"), "path"))
    plan = plan_ingestion(files, families, own_spelling=True)
    if not lenient and (rejected := plan.rejections.collect()):
        raise InvalidDeliveryError(
            "; ".join(" ".join(filter(None, row[2:])) for row in rejected)
        )
    _commit_load(warehouse, plan)
    return files


def _commit_load(warehouse: Warehouse, plan: IngestionPlan) -> DataFrame:
    """Write all tables under one load number, with the rejections last as the commit marker."""
    tables = [REJECTIONS_TABLE, *(family.table for family in (*LAYOUT, *plan.rows))]
    label = f"{_LOAD_LABEL_PREFIX}{max(_parse_load_number(warehouse.label(table)) for table in set(tables)) + 1}"
    writes = [
        partial(warehouse.replace, df, family.table, label)
        for family, df in plan.rows.items()
    ]
    run_concurrently(warehouse.spark, writes)
    return warehouse.replace(plan.rejections, REJECTIONS_TABLE, label)


def append_rows(warehouse: Warehouse, rows: DataFrame, family: FileFamily) -> None:
    """Append `plan_ingestion` rows to a raw table, evolving its schema to match a full load."""
    existing = warehouse.read(family.table)
    lineage_columns = _lineage_columns(family)
    source_columns = sorted(
        {*existing.columns, *rows.columns}.difference(lineage_columns)
    )
    columns = [
        *_table_columns(family, source_columns, own_spelling=False),
        *lineage_columns,
    ]
    aligned = rows.unionByName(existing.limit(0), allowMissingColumns=True)
    warehouse.append(
        aligned.select(*columns), family.table, warehouse.label(family.table)
    )


def _lineage_columns(family: FileFamily) -> tuple[str, ...]:
    return *family.year_column, "ingestionDate", "source", "fileName"


def _parse_load_number(label: str) -> int:
    return (
        int(label.removeprefix(_LOAD_LABEL_PREFIX))
        if label.startswith(_LOAD_LABEL_PREFIX)
        else 0
    )


def find_uncommitted_tables(warehouse: Warehouse, layout: Layout = LAYOUT) -> list[str]:
    """Return the raw tables last replaced by a load that never committed."""
    reports = warehouse.folder(REJECTIONS_TABLE).versions()
    committed = {_parse_load_number(report.label) for report in reports}
    loads = {
        family.table: _parse_load_number(warehouse.label(family.table))
        for family in layout
    }
    # Rejection reports from older loads may have been purged.
    oldest = min(committed, default=0)
    return [
        table
        for table, load in loads.items()
        if load > oldest and load not in committed
    ]


def find_rejections(
    files: DataFrame, families: Sequence[FileFamily] = LAYOUT
) -> DataFrame:
    """Return the missing files and header collisions a load would report, without loading data."""
    headers = csv_files.with_header(
        filter_by_family(csv_files.first_sections(files), families)
    )
    return _explode_rejections(_check_deliveries(headers, families))


def _explode_rejections(checks: DataFrame) -> DataFrame:
    return checks.select("family", "delivery", inline("problems"))


def _check_deliveries(headers: DataFrame, families: Sequence[FileFamily]) -> DataFrame:
    """Collect column names and errors per family and delivery (at most one file per year each)."""
    collision = struct(
        col("path").alias("fileName"),
        lit("clashing_headers").alias("reason"),
        to_json(csv_files.clashing_headers()).alias("clashingHeaders"),
    )
    deliveries = headers.groupBy("family", "delivery").agg(
        array_distinct(flatten(collect_set("names"))).alias("names"),
        max_by("path", struct(F.size("names"), "path")).alias("widest"),
        collect_set("relativePath").alias("present"),
        collect_set(when(csv_files.has_header_collision(), collision)).alias("clashes"),
    )
    paths = {family.name: list(family.files) for family in families}
    expected = try_element_at(
        complex_literal(paths, "map<string, array<string>>"), "family"
    )
    missing = transform(
        array_except(expected, "present"),
        lambda path: struct(
            concat_ws("/", "delivery", path).alias("fileName"),
            lit("missing_file").alias("reason"),
            lit(None).cast("string").alias("clashingHeaders"),
        ),
    )
    problems = concat(missing, "clashes").alias("problems")
    return deliveries.select("family", "delivery", "names", "widest", problems)


def _explode_column_names(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("name", explode("names")).withColumn(
        "key", lower("name")
    )


def _rank_column_names(accepted: DataFrame) -> DataFrame:
    """Rank columns as (family, key, spelling), favoring frequent ones and narrow deliveries."""
    return (
        _explode_column_names(accepted.withColumn("width", F.size("names")))
        .groupBy("family", "key")
        .agg(
            F.min("name").alias("spelling"),
            row_count("uses"),
            F.min("width").alias("width"),
        )
        .orderBy(col("width") / col("uses"), "family", "key")
        .select("family", "key", "spelling")
    )


def _column_limit_rejections(accepted: DataFrame) -> DataFrame:
    allowed_columns = _rank_column_names(accepted).limit(MAX_COLUMNS)
    return (
        _explode_column_names(accepted)
        .join(allowed_columns, ["family", "key"], "anti")
        .selectExpr(
            "family", "delivery", "widest AS fileName", "'too_many_columns' AS reason"
        )
        .distinct()
    )


def _table_columns(
    family: FileFamily, source_columns: list[str], own_spelling: bool
) -> list[str]:
    """Return the family's expected columns, followed by any extra columns in its files."""
    overrides = {camel_name(name): name for name in source_columns if own_spelling}
    expected = (overrides.get(camel_name(name), name) for name in family.columns)
    by_lower_name = {}
    for name in (
        *expected,
        *sorted(source_columns, key=lambda name: name.removeprefix("file__").lower()),
    ):
        by_lower_name.setdefault(name.lower(), name)
    return list(by_lower_name.values())


def _parse_raw_rows(
    files: DataFrame, family: FileFamily, columns: list[str]
) -> DataFrame:
    indexed = csv_files.with_column_indexes(csv_files.with_header(files), columns)
    chunks = csv_files.split_into_chunks(
        indexed.select("path", "fileYear", "indexes", "content")
    )
    # Rebalancing before splitting fields also parallelizes the parsing of a single very large file.
    fields = csv_files.with_fields(compact_files(chunks))
    # Sanitized names never contain double underscores, so this prefix cannot cause a new collision.
    values = {
        f"file__{name}" if name.lower() in _LINEAGE_KEYS else name: value
        for name, value in csv_files.field_values(columns).items()
    }
    lineage_columns = _lineage_columns(family)
    return conform_columns(
        add_lineage(fields, family.source, col("path")),
        values | {name: name for name in lineage_columns},
    )


def read_raw_tables(
    warehouse: Warehouse, layout: Layout = LAYOUT, *extra_columns: str
) -> RawTables:
    """Read the silver layer's input tables with their expected columns plus `extra_columns`."""

    def read_table(family: FileFamily) -> DataFrame:
        df = warehouse.read(family.table)
        by_camel_name = {camel_name(name): name for name in df.columns}
        by_lower_name = {name.lower(): name for name in df.columns}
        resolved = {
            name.lower(): by_lower_name.get(name.lower())
            or by_camel_name.get(camel_name(name))
            for name in family.columns
        }
        selected = {
            name: source_name for name, source_name in resolved.items() if source_name
        }
        return conform_columns(
            df, selected | {n: n for n in (*family.year_column, *extra_columns)}
        )

    return RawTables(*map(read_table, (layout.titles, layout.credits, layout.merged)))


def row_counts(
    warehouse: Warehouse, families: Sequence[FileFamily] = LAYOUT
) -> DataFrame:
    """Return (table_name, row_count) for each raw table, omitting the layer prefix from names."""
    tables = {
        family.table.split(".")[1]: warehouse.read(family.table) for family in families
    }
    return table_row_counts(tables)
