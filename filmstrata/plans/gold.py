"""Gold layer: the movie fact table that all reports read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmstrata.functions.dates import decade
from filmstrata.functions.numbers import bucket_label

GOLD_TABLE = "gold.movies"

# SQL expressions for the movie key of a linked or fact row: its `match_key` and release year.
FACT_KEY = ("lower(title COLLATE UNICODE) COLLATE UTF8_BINARY", "releaseYear")

# Runtime bucket boundaries (exclusive upper bounds, in minutes) and labels, which use en dashes.
RUNTIME_EDGES = (60, 90, 120)
RUNTIME_BUCKETS = ("Under 1h", "60–89 min", "90–119 min", "120+ min")
UNKNOWN_RUNTIME = "Unknown"


def gold_movies(movies: DataFrame) -> DataFrame:
    """Add the decade and runtime bucket reporting dimensions to the linked silver movies."""
    bucket = bucket_label(
        col("runtimeMinutes"), RUNTIME_EDGES, RUNTIME_BUCKETS, UNKNOWN_RUNTIME
    )
    return movies.withColumns(
        {"decade": decade(col("releaseYear")), "runtimeBucket": bucket}
    )
