"""Warehouse refresh orchestration. Each layer is built from the previous layer's stored tables."""

import hashlib
import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_element_at

from filmstrata.functions.building import complex_literal
from filmstrata.plans import bronze, silver
from filmstrata.plans.gold import GOLD_TABLE, gold_movies
from filmstrata.plans.landing import LandingArea
from filmstrata.plans.layout import LAYOUT, Layout
from filmstrata.plans.reconciliation import (
    DELIVERIES_TABLE,
    reconcile,
    reconcile_deliveries,
)
from filmstrata.plans.reports import STANDARD_REPORTS
from filmstrata.plans.silver import (
    CATALOG_TABLE,
    MOVIES_TABLE,
    RATINGS_TABLE,
    RawTables,
)
from filmstrata.session import run_concurrently
from filmstrata.sources.warehouse import Warehouse

# Tables within a stage depend only on earlier stages and are built concurrently.
STAGES = {
    "sources": (CATALOG_TABLE, RATINGS_TABLE),
    "linked": (MOVIES_TABLE,),
    "facts": (GOLD_TABLE,),
}
MODEL_TABLES = tuple(table for tables in STAGES.values() for table in tables)

ROW_COUNTS_TABLE = "audit.bronze_row_counts"
RECONCILIATION_TABLE = "audit.catalog_reconciliation"


class _Stamp(NamedTuple):
    """A table's refresh number, run number and input fingerprint, stored in its write label."""

    refresh: int
    run: int
    inputs: str

    @property
    def label(self) -> str:
        return f"refresh.{self.refresh}.run.{self.run}.from{self.inputs}"

    @classmethod
    def parse(cls, label: str) -> "_Stamp | None":
        match = re.fullmatch(r"refresh\.(\d+)\.run\.(\d+)\.from(\w*)", label)
        return cls(int(match[1]), int(match[2]), match[3]) if match else None


def store_catalog(
    warehouse: Warehouse, titles: DataFrame, credits: DataFrame, label: str = ""
) -> DataFrame:
    """Overwrite the silver catalog table and return it."""
    return warehouse.overwrite(
        silver.silver_catalog(titles, credits), CATALOG_TABLE, label
    )


def store_ratings(
    warehouse: Warehouse, merged: DataFrame, label: str = ""
) -> DataFrame:
    """Replace the silver ratings table, including its schema, and return it."""
    return warehouse.replace(silver.silver_ratings(merged), RATINGS_TABLE, label)


def store_linked_movies(warehouse: Warehouse, label: str = "") -> DataFrame:
    """Join the stored catalog and ratings, overwrite the silver movies table and return it."""
    movies = silver.silver_movies(
        warehouse.read(CATALOG_TABLE), warehouse.read(RATINGS_TABLE)
    )
    return warehouse.overwrite(movies, MOVIES_TABLE, label)


def store_facts(warehouse: Warehouse, label: str = "") -> DataFrame:
    """Overwrite the fact table from the stored silver movies table and return it."""
    return warehouse.overwrite(
        gold_movies(warehouse.read(MOVIES_TABLE)), GOLD_TABLE, label
    )


def build_models(
    warehouse: Warehouse,
    raw: RawTables,
    last_stage: str = "facts",
    resume: bool = False,
) -> None:
    """Build the silver and gold tables for all stages up to and including `last_stage`.

    Each table is labelled with its refresh number and the run number within that refresh. If
    `resume` is set, the latest refresh is incomplete and the input files of `raw` are unchanged,
    only the remaining tables are built. Otherwise a new refresh starts.
    """
    builders = {
        CATALOG_TABLE: partial(store_catalog, warehouse, raw.titles, raw.credits),
        RATINGS_TABLE: partial(store_ratings, warehouse, raw.ratings),
        MOVIES_TABLE: partial(store_linked_movies, warehouse),
        GOLD_TABLE: partial(store_facts, warehouse),
    }
    stamps = _read_build_stamps(warehouse)
    fingerprint = _fingerprint(raw)
    latest_stamp = max(stamps.values(), default=_Stamp(0, 0, fingerprint))
    completed = {
        table
        for table, stamp in stamps.items()
        if (stamp.refresh, stamp.inputs) == (latest_stamp.refresh, fingerprint)
    }
    if resume and latest_stamp.inputs == fingerprint and GOLD_TABLE not in completed:
        stamp = _Stamp(latest_stamp.refresh, latest_stamp.run + 1, fingerprint)
    else:
        stamp, completed = _Stamp(latest_stamp.refresh + 1, 1, fingerprint), set()

    for stage, tables in STAGES.items():
        jobs = [
            partial(builders[table], stamp.label)
            for table in tables
            if table not in completed
        ]
        run_concurrently(warehouse.spark, jobs)
        if jobs:
            # Invalidate downstream tables, since their inputs have just been rebuilt.
            completed = set()
        if stage == last_stage:
            break


def _fingerprint(raw: RawTables) -> str:
    """Hash the input file paths, which identify a version as stored tables never reuse them."""
    paths = sorted(path for df in raw for path in df.inputFiles())
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def model_status(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, built_in_run, row_count) for the tables written by `build_models`."""
    runs = {table: stamp.run for table, stamp in _read_build_stamps(warehouse).items()}
    run = try_element_at(complex_literal(runs, "map<string, int>"), "table_name")
    return warehouse.row_counts(runs).select(
        "table_name", run.alias("built_in_run"), "row_count"
    )


def _read_build_stamps(warehouse: Warehouse) -> dict[str, _Stamp]:
    stamps = {table: _Stamp.parse(warehouse.label(table)) for table in MODEL_TABLES}
    return {table: stamp for table, stamp in stamps.items() if stamp}


def refresh_models(
    warehouse: Warehouse,
    layout: Layout = LAYOUT,
    strict: bool = False,
    resume: bool = False,
) -> None:
    """Run `build_models` on the bronze tables, or raise `IncompleteLoadError` after a partial load.

    With `strict`, a malformed number fails the refresh before any table is written.
    """
    if uncommitted := bronze.find_uncommitted_tables(warehouse, layout):
        raise bronze.IncompleteLoadError(
            f"A load stopped after writing {uncommitted}; repeat it."
        )
    raw = bronze.read_raw_tables(warehouse, layout)
    if strict:
        silver.validate_numeric_columns(raw)
    build_models(warehouse, raw, resume=resume)


def table_counts(warehouse: Warehouse, layout: Layout = LAYOUT) -> DataFrame:
    """Return (table_name, row_count) for the nine stored bronze, silver and gold tables."""
    return warehouse.row_counts([*(family.table for family in layout), *MODEL_TABLES])


def full_refresh(
    warehouse: Warehouse,
    files: DataFrame,
    layout: Layout = LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all nine tables from the (path, content) rows of `files` and return row counts."""
    bronze.load_deliveries(warehouse, files, layout)
    refresh_models(warehouse, layout, strict)
    return table_counts(warehouse, layout)


def store_reports(warehouse: Warehouse) -> None:
    """Build the standard reports from the stored fact table and write them to the warehouse."""
    gold = warehouse.read(GOLD_TABLE)
    tables = {
        f"reports.{name}": report_fn(gold)
        for name, report_fn in STANDARD_REPORTS.items()
    }
    _write_tables(warehouse, tables)


def refresh_from_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    layout: Layout = LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Land new archives, rebuild all layers and write the audit tables and reports.

    Returns the stored fact table.
    """
    landing = LandingArea.of(warehouse)
    landing.land_pending(archives)
    files = landing.files()
    bronze.load_deliveries(warehouse, files, layout)
    return _finish_refresh(
        warehouse, _build_audit_tables(warehouse, files, layout), layout, strict
    )


def refresh_from_folder(
    warehouse: Warehouse,
    folder: str,
    layout: Layout = LAYOUT,
    strict: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Like `refresh_from_archives`, for one extracted delivery and with per-family reconciliation.

    See `bronze.load_folder` for `lenient`.
    """
    files = bronze.load_folder(warehouse, folder, layout, lenient)
    delivery_audit = {DELIVERIES_TABLE: reconcile_deliveries(warehouse, files, layout)}
    return _finish_refresh(
        warehouse,
        _build_audit_tables(warehouse, files, layout) | delivery_audit,
        layout,
        strict,
    )


def _build_audit_tables(
    warehouse: Warehouse, files: DataFrame, layout: Layout
) -> dict[str, DataFrame]:
    return {
        ROW_COUNTS_TABLE: bronze.row_counts(warehouse, layout),
        RECONCILIATION_TABLE: reconcile(warehouse, files, layout.catalog),
    }


def _finish_refresh(
    warehouse: Warehouse,
    audit_tables: dict[str, DataFrame],
    layout: Layout,
    strict: bool,
) -> DataFrame:
    def refresh_models_and_reports() -> None:
        refresh_models(warehouse, layout, strict)
        store_reports(warehouse)

    run_concurrently(
        warehouse.spark,
        [refresh_models_and_reports, partial(_write_tables, warehouse, audit_tables)],
    )
    return warehouse.read(GOLD_TABLE)


def _write_tables(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    jobs = [partial(warehouse.replace, df, table) for table, df in tables.items()]
    run_concurrently(warehouse.spark, jobs)
