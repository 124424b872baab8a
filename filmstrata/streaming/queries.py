"""Entry points that run each streaming job until all available input has been processed.

If the session has a warehouse configured, subsequent runs process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import silver
from filmstrata.plans.layout import LAYOUT
from filmstrata.plans.refresh import store_ratings
from filmstrata.session import run_concurrently
from filmstrata.sources.tables import read_tables, stream_table
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming import jobs


def stream_bronze_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming catalog title file to the bronze table exactly once."""
    files = stream_table(spark, data_dir, "landing_files")
    family = LAYOUT.titles
    bronze_df = jobs.ingest_catalog_files(
        Warehouse.for_session(spark), files, family
    ).result()
    return bronze_df.select(*family.columns, "source", "fileName")


def stream_delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming files and flag when a delivery has every year of a ratings family."""
    files = stream_table(spark, data_dir, "landing_files")
    return jobs.track_deliveries(Warehouse.for_session(spark), files).result()


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load attempts per day, handling duplicate and late log entries."""
    log = stream_table(spark, data_dir, "load_log")
    return jobs.track_load_activity(Warehouse.for_session(spark), log).result()


def stream_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the silver ratings table as raw ratings rows arrive."""
    merged_ratings = stream_table(spark, data_dir, "ratings_merged")
    return jobs.maintain_ratings(Warehouse.for_session(spark), merged_ratings).result()


def stream_gold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize directors and ratings, then maintain the fact table as catalog titles arrive."""
    warehouse = Warehouse.for_session(spark)
    credits, merged_ratings = read_tables(
        spark, data_dir, "catalog_credits", "ratings_merged"
    )
    lookup_tasks = [
        lambda: warehouse.overwrite(
            silver.first_directors(credits), silver.DIRECTORS_TABLE
        ),
        lambda: store_ratings(warehouse, merged_ratings),
    ]
    directors, ratings = run_concurrently(spark, lookup_tasks)
    titles = stream_table(spark, data_dir, "catalog_titles")
    return jobs.maintain_facts(warehouse, titles, directors, ratings).result()


def stream_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and distinct movies per release year as catalog titles arrive."""
    titles = stream_table(spark, data_dir, "catalog_titles")
    return jobs.count_titles_per_year(Warehouse.for_session(spark), titles).result()


def stream_director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per director as credits arrive, accounting for reassigned titles."""
    credits = stream_table(spark, data_dir, "catalog_credits")
    return jobs.count_director_titles(Warehouse.for_session(spark), credits).result()
