"""Warehouse job entry points. Each job reads its input tables from a data directory.

Jobs write to the session's warehouse. Unless one is configured, each run gets a new warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.folders import Folder
from filmstrata.operators.ordering import preview
from filmstrata.plans import (
    bronze,
    gold,
    incremental,
    lineage,
    maintenance,
    reconciliation,
    refresh,
    reports,
    silver,
    storage,
)
from filmstrata.plans.landing import LandingArea
from filmstrata.plans.layout import LAYOUT, FileFamily
from filmstrata.plans.views import catalog_view, gold_view, raw_view
from filmstrata.scratch import scratch_path
from filmstrata.sources.tables import read_table, read_tables, table_path
from filmstrata.sources.warehouse import Warehouse


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all delivered archives and return the outcome for each archive member."""
    landing = LandingArea.of(Warehouse.for_session(spark))
    return landing.land(read_table(spark, data_dir, "landing_archives"))


def land_archives_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives not marked as loaded in the load log and return their outcomes."""
    landing = LandingArea.of(Warehouse.for_session(spark))
    archives = read_table(spark, data_dir, "landing_archives")
    return landing.land_pending(archives, read_table(spark, data_dir, "load_log"))


def _load_family(spark: SparkSession, data_dir: str, family: FileFamily) -> DataFrame:
    warehouse = Warehouse.for_session(spark)
    bronze.load_deliveries(
        warehouse, read_table(spark, data_dir, "landing_files"), [family]
    )
    bronze_df = warehouse.read(family.table)
    return bronze_df.select(*family.columns, *family.year_column, "source", "fileName")


def bronze_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalog title files into a bronze table."""
    return _load_family(spark, data_dir, LAYOUT.titles)


def bronze_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalog credit files into a bronze table."""
    return _load_family(spark, data_dir, LAYOUT.credits)


def bronze_ratings_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly listing files of all complete deliveries into a bronze table."""
    return _load_family(spark, data_dir, LAYOUT.listing)


def bronze_ratings_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly detail files of all complete deliveries into a bronze table."""
    return _load_family(spark, data_dir, LAYOUT.details)


def bronze_ratings_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly merged ratings files of all complete deliveries into a bronze table."""
    return _load_family(spark, data_dir, LAYOUT.merged)


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five bronze tables and return their row counts."""
    warehouse = Warehouse.for_session(spark)
    bronze.load_deliveries(warehouse, read_table(spark, data_dir, "landing_files"))
    return bronze.row_counts(warehouse)


def bronze_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog files and reconcile their record counts against the bronze tables."""
    warehouse = Warehouse.for_session(spark)
    files = read_table(spark, data_dir, "landing_files")
    bronze.load_deliveries(warehouse, files, LAYOUT.catalog)
    return reconciliation.reconcile(warehouse, files)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files and write the source, loaded and dropped counts per delivery and family."""
    warehouse = Warehouse.for_session(spark)
    files = read_table(spark, data_dir, "landing_files")
    bronze.load_deliveries(warehouse, files)
    delivery_counts = reconciliation.reconcile_deliveries(warehouse, files)
    return warehouse.replace(delivery_counts, reconciliation.DELIVERIES_TABLE)


def bronze_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing files and header collisions that block a load, without loading data."""
    return bronze.find_rejections(read_table(spark, data_dir, "landing_files"))


def first_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credited director with the lowest person id for each title."""
    return silver.first_directors(read_table(spark, data_dir, "catalog_credits"))


def silver_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed catalog movies with their directors, deduplicated by title and year."""
    titles = read_table(spark, data_dir, "catalog_titles")
    credits = read_table(spark, data_dir, "catalog_credits")
    return refresh.store_catalog(Warehouse.for_session(spark), titles, credits)


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ratings with ids parsed from their URLs, deduplicated by title and year."""
    merged = read_table(spark, data_dir, "ratings_merged")
    return refresh.store_ratings(Warehouse.for_session(spark), merged)


def silver_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver source tables, then the catalog movies joined to their ratings."""
    warehouse = Warehouse.for_session(spark)
    refresh.build_models(warehouse, raw_view(spark, data_dir), last_stage="linked")
    return warehouse.read(silver.MOVIES_TABLE)


def gold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer, then the fact table with its decade and runtime bucket columns."""
    warehouse = Warehouse.for_session(spark)
    refresh.build_models(warehouse, raw_view(spark, data_dir))
    return warehouse.read(gold.GOLD_TABLE)


def _facts(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Read the fact table from the session's warehouse, or compute it from the inputs if absent."""
    warehouse = Warehouse.for_session(spark)
    if warehouse.exists(gold.GOLD_TABLE):
        return warehouse.read(gold.GOLD_TABLE)
    return gold_view(spark, data_dir, *details)


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by release year."""
    return reports.titles_per_year(_facts(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 directors by movie count, with their mean rating."""
    return reports.top_directors(_facts(spark, data_dir))


def certification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by age certification."""
    return reports.certification_counts(_facts(spark, data_dir, "ageCertification"))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary rows of the fact table."""
    return preview(_facts(spark, data_dir, *silver.FACT_DETAIL_COLUMNS))


def stored_gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, export all reports from it and return the standard ones unioned."""
    warehouse = Warehouse.for_session(spark)
    refresh.build_models(warehouse, raw_view(spark, data_dir))
    return reports.run_reports(warehouse, scratch_path(spark, "reports"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine tables from the landed files and return their row counts."""
    files = read_table(spark, data_dir, "landing_files")
    return refresh.full_refresh(Warehouse.for_session(spark), files)


def incremental_refresh(
    spark: SparkSession, data_dir: str, cut: datetime | None = None
) -> DataFrame:
    """Build all tables from files up to a cutoff, load the rest and flag changed fact rows."""
    warehouse = Warehouse.for_session(spark)
    files = read_table(spark, data_dir, "landing_files")
    initial_files = (
        files.filter(files.modified_at <= cut)
        if cut
        else incremental.filter_earlier_half(files)
    )
    incremental.refresh_incrementally(warehouse, initial_files)
    previous_gold = warehouse.read(gold.GOLD_TABLE)
    incremental.refresh_incrementally(warehouse, files)
    return incremental.with_fact_actions(previous_gold, warehouse.read(gold.GOLD_TABLE))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables and trace each fact row's title, director and rating to its source file."""
    warehouse = Warehouse.for_session(spark)
    refresh.full_refresh(warehouse, read_table(spark, data_dir, "landing_files"))
    return lineage.fact_lineage(warehouse)


def warehouse_format_migration(
    spark: SparkSession, data_dir: str, formats: tuple[str, str] = ("orc", "parquet")
) -> DataFrame:
    """Build all tables in one file format, copy them to another and compare the two warehouses."""
    source, target = (Warehouse.scratch(spark, file_format) for file_format in formats)
    refresh.full_refresh(source, read_table(spark, data_dir, "landing_files"))
    tables = [*(family.table for family in LAYOUT), *refresh.MODEL_TABLES]
    storage.copy_tables(source, target, tables)
    return storage.compare_tables(source, target, tables)


def archive_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from archives to the fact table, audit tables and reports."""
    archives = read_table(spark, data_dir, "landing_archives")
    return refresh.refresh_from_archives(Warehouse.for_session(spark), archives)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the sources stage, resume it and report which run built each table."""
    warehouse = Warehouse.for_session(spark)
    raw = raw_view(spark, data_dir)
    refresh.build_models(warehouse, raw, last_stage="sources")
    refresh.build_models(warehouse, raw, resume=True)
    return refresh.model_status(warehouse)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw credits, capping the file count by data size, and return the table."""
    size_in_bytes = Folder(
        spark, table_path(data_dir, "catalog_credits")
    ).size_in_bytes()
    credits = read_table(spark, data_dir, "catalog_credits")
    table = "bronze.catalog_credits_compact"
    max_files = storage.max_file_count(size_in_bytes)
    return storage.compact_table(
        Warehouse.for_session(spark), credits, table, max_files
    )


def gold_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all movies with a global row number, sorted by year and then by descending rating."""
    return storage.export_movie_list(
        gold_view(spark, data_dir), scratch_path(spark, "export")
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings from the earlier year folders, then upsert those from the latest one."""
    warehouse = Warehouse.for_session(spark)
    earlier, latest = maintenance.split_newest_folder(
        read_table(spark, data_dir, "ratings_merged")
    )
    refresh.store_ratings(warehouse, earlier)
    return maintenance.upsert_ratings(warehouse, latest)


def ratings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the silver ratings from the listing and detail files and flag the changes."""
    table_names = ("ratings_merged", "ratings_listing", "ratings_details")
    return maintenance.backfill_ratings(*read_tables(spark, data_dir, *table_names))


def ratings_folder_retraction(
    spark: SparkSession, data_dir: str, file_year: int = 2020
) -> DataFrame:
    """Write the ratings from all year folders, retract one folder and return the changed rows."""
    warehouse = Warehouse.for_session(spark)
    merged = read_table(spark, data_dir, "ratings_merged")
    refresh.store_ratings(warehouse, merged)
    return maintenance.retract_folder(warehouse, merged, file_year)


def gold_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows added or removed by loading the latest ratings folder."""
    earlier, latest = maintenance.split_newest_folder(
        read_table(spark, data_dir, "ratings_merged")
    )
    return maintenance.fact_changes(catalog_view(spark, data_dir), earlier, latest)
