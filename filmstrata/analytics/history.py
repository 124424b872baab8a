"""Rating change history across yearly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead

from filmstrata.functions.numbers import parse_number
from filmstrata.operators.schema import conform_columns
from filmstrata.plans.silver import ratings_id


def rating_history(raw_ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history per movie id from raw ratings rows.

    Each row is valid from `fromYear` (inclusive) to `toYear` (exclusive, null for the current
    row). `folders` is the number of years in that interval in which the movie was listed.
    """
    ratings = conform_columns(
        raw_ratings,
        {
            "imdbId": ratings_id("movie_link"),
            "fromYear": "file_year",
            "rating": parse_number("rating", "double"),
        },
    )
    # Deduplicate to one row per id and year folder.
    yearly_ratings = (
        ratings.groupBy("imdbId", "fromYear")
        .agg(F.max("rating").alias("imdbRating"))
        .filter("imdbId <> '' AND imdbRating IS NOT NULL")
    )
    movie_window = Window.partitionBy("imdbId").orderBy("fromYear")
    forward_window = movie_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    rating_changes = yearly_ratings.withColumns(
        {
            "previous": lag("imdbRating").over(movie_window),
            "remaining": count("fromYear").over(forward_window),
        }
    ).filter("previous IS DISTINCT FROM imdbRating")
    return rating_changes.select(
        "imdbId",
        "fromYear",
        lead("fromYear").over(movie_window).alias("toYear"),
        "imdbRating",
        (col("remaining") - lead("remaining", default=0).over(movie_window)).alias(
            "folders"
        ),
    )
