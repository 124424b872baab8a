"""Entry points that run the record linkage analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.matching import duplicates, links
from filmstrata.plans.views import catalog_view, credits_view, ratings_view
from filmstrata.sources.tables import read_tables


def _load_sources(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    return catalog_view(spark, data_dir, *extra_columns), ratings_view(spark, data_dir)


def link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies matched by id, matched by title, or unmatched, per release year."""
    return links.link_outcomes(*_load_sources(spark, data_dir))


def link_priority_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each movie to at most one ratings row by id, falling back to title and year."""
    return links.link_by_priority(*_load_sources(spark, data_dir))


def fuzzy_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ratings rows for unmatched movies, within two title edits and one release year."""
    return links.fuzzy_title_links(*_load_sources(spark, data_dir))


def shared_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids shared by multiple movies and the number of extra fact rows each adds."""
    return links.shared_id_conflicts(*_load_sources(spark, data_dir))


def unlinked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched ratings rows, which are excluded from the fact table."""
    return links.unlinked_ratings(*_load_sources(spark, data_dir))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating and runtime differences between the two sources, per release year."""
    return links.source_disagreement(*_load_sources(spark, data_dir, "runtimeMinutes"))


def doubtful_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id matches that appear to link different movies."""
    return links.find_suspicious_id_links(
        *_load_sources(spark, data_dir, "runtimeMinutes")
    )


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the (title, year) keys that refer to the same movie, based on shared ids."""
    titles, ratings = read_tables(spark, data_dir, "catalog_titles", "ratings_merged")
    return duplicates.build_identity_clusters(titles, ratings)


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of titles that share at least 80% of their credited people."""
    return duplicates.find_similar_casts(credits_view(spark, data_dir))
