"""Analytics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.analytics import history, movies, network, people
from filmstrata.plans.views import catalog_view, credits_view, gold_view
from filmstrata.sources.tables import read_table


def decade_runtime_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies by decade and runtime bucket, with subtotals."""
    return movies.decade_runtime_cube(gold_view(spark, data_dir, "runtimeMinutes"))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog size, median rating and median runtime by release year."""
    return movies.yearly_trend(gold_view(spark, data_dir, "runtimeMinutes"))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of movies and mean rating by decade."""
    return movies.genre_trends(gold_view(spark, data_dir, "genres"))


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise co-productions for each country pair."""
    return movies.country_coproductions(
        gold_view(spark, data_dir, "productionCountries")
    )


def certification_runtime_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by age certification and runtime bucket."""
    gold = gold_view(spark, data_dir, "runtimeMinutes", "ageCertification")
    return movies.certification_runtime_crosstab(gold)


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's ten highest-rated movies with at least 1,000 votes."""
    return movies.top_movies_per_year(gold_view(spark, data_dir))


def approx_gold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating, votes and runtime for each decade."""
    return movies.measure_quantiles(gold_view(spark, data_dir, "runtimeMinutes"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's SCD Type 2 rating history from the yearly snapshots."""
    return history.rating_history(read_table(spark, data_dir, "ratings_merged"))


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career statistics for every director or co-director of a catalog movie."""
    return people.director_careers(
        catalog_view(spark, data_dir), credits_view(spark, data_dir)
    )


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List director-actor pairs that share more than one title."""
    return people.director_actor_pairs(credits_view(spark, data_dir))


def person_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person dimension: one row per credited person, with their most frequent name."""
    return people.person_dimension(read_table(spark, data_dir, "catalog_credits"))


def movie_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast size and all director names for each catalog movie."""
    return people.movie_credit_summary(
        catalog_view(spark, data_dir), credits_view(spark, data_dir)
    )


def approx_people_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of credited people per year, per decade and overall."""
    return people.people_per_period(
        catalog_view(spark, data_dir), credits_view(spark, data_dir)
    )


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score people by their PageRank in the credits graph."""
    return network.person_influence(credits_view(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's hop count, via shared titles, to the director with the most titles."""
    return network.collaboration_distance(credits_view(spark, data_dir))
