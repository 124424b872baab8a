"""Queries that train and apply each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.learning import labels, linkage, scores
from filmstrata.plans.silver import FACT_DETAIL_COLUMNS
from filmstrata.plans.views import (
    catalog_view,
    credits_view,
    directors_view,
    ratings_view,
)


def predict_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for unscored and holdout movies, alongside any actual score."""
    catalog = catalog_view(spark, data_dir, *FACT_DETAIL_COLUMNS)
    return scores.predict_scores(catalog, directors_view(spark, data_dir))


def predict_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age certifications for unrated and holdout movies, alongside the actual value."""
    catalog = catalog_view(spark, data_dir, "ageCertification", "description")
    return labels.predict_certifications(catalog)


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for unlabelled and holdout movies, alongside any actual genres."""
    return labels.predict_genres(catalog_view(spark, data_dir, "genres", "description"))


def learned_movie_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ratings rows to movies without an id, and to holdout movies with their id masked."""
    catalog = catalog_view(spark, data_dir, "runtimeMinutes")
    return linkage.propose_links(catalog, ratings_view(spark, data_dir))
