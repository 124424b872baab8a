"""Lazy views of the model tables over a directory of input tables.

Nothing is materialized, so a report on a view reads only the tables and columns it needs. Callers
list the detail columns they use in `detail_cols`; see `silver.best_listing_preference`.
"""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import silver
from filmstrata.plans.gold import gold_movies
from filmstrata.sources.tables import read_table, read_tables


def raw_view(spark: SparkSession, data_dir: str) -> silver.RawTables:
    """Return the raw titles, credits and merged ratings."""
    table_names = ("catalog_titles", "catalog_credits", "ratings_merged")
    return silver.RawTables(*read_tables(spark, data_dir, *table_names))


def catalog_view(spark: SparkSession, data_dir: str, *detail_cols: str) -> DataFrame:
    """Return the cleaned, deduplicated catalog movies without the director column."""
    return silver.catalog_movies(
        read_table(spark, data_dir, "catalog_titles"), detail_cols
    )


def credits_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned credits with non-null title and person ids."""
    return silver.person_credits(read_table(spark, data_dir, "catalog_credits"))


def ratings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated movie ratings."""
    return silver.silver_ratings(read_table(spark, data_dir, "ratings_merged"))


def directors_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one director per title."""
    return silver.first_directors(read_table(spark, data_dir, "catalog_credits"))


def gold_view(spark: SparkSession, data_dir: str, *detail_cols: str) -> DataFrame:
    """Return the movie fact table."""
    movies = catalog_view(spark, data_dir, *detail_cols)
    catalog = silver.with_director(movies, directors_view(spark, data_dir))
    return gold_movies(silver.silver_movies(catalog, ratings_view(spark, data_dir)))
