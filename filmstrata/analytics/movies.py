"""Movie fact table aggregations. A movie with multiple ratings matches counts once per match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    try_sum,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.building import complex_literal
from filmstrata.functions.text import list_items
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.dedup import Preference, best_per_key, top_per_key
from filmstrata.operators.ordering import exact_medians
from filmstrata.operators.schema import union_by_name
from filmstrata.plans.gold import RUNTIME_BUCKETS, UNKNOWN_RUNTIME
from filmstrata.scratch import materialize_with_count

_BUCKET_COLUMNS = ("unknownRuntime", "under60", "from60", "from90", "from120")
_MOVIE_RANKING = Preference(highest=("imdbRating", "imdbVotes"), lowest=("title",))


def decade_runtime_cube(gold: DataFrame) -> DataFrame:
    """Aggregate counts, mean rating and votes by decade and runtime bucket, with all subtotals.

    `level` distinguishes a subtotal's null from an unknown decade. A vote total that overflows
    bigint is null.
    """
    # Add a dummy row so empty input still yields a grand total. Its null flag is never counted.
    padded = union_by_name(
        [gold, gold.sparkSession.sql("SELECT boolean(NULL) AS hasImdbMatch")]
    )
    cube = padded.cube("decade", "runtimeBucket").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'cell', 'decade', 'bucket', 'total') AS level"
        ),
        count("hasImdbMatch").alias("titleCount"),
        count_if("hasImdbMatch").alias("matchedCount"),
        avg("imdbRating").alias("avgImdbRating"),
        try_sum("imdbVotes").alias("totalVotes"),
    )
    return cube.filter("titleCount > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def yearly_trend(gold: DataFrame) -> DataFrame:
    """Compute movie counts and exact median rating and runtime per non-null release year.

    Includes the running total and year-over-year change of the count.
    """
    measures = ["imdbRating", "runtimeMinutes"]
    unpivoted = gold.unpivot("releaseYear", measures, "measure", "value")
    medians = exact_medians(
        filter_not_null(unpivoted, "releaseYear"), ["releaseYear", "measure"], "value"
    )
    # Unpivoting yields two rows per movie, one per measure, so halve the running total.
    yearly = medians.groupBy("releaseYear").agg(
        expr("max(rows) AS titleCount"),
        expr("max(rowsUpTo) DIV 2 AS cumulativeCount"),
        expr("max(median) FILTER (WHERE measure = 'imdbRating') AS medianRating"),
        expr("max(median) FILTER (WHERE measure = 'runtimeMinutes') AS medianRuntime"),
    )
    lagged = yearly.selectExpr(
        "try_add(releaseYear, 1) AS releaseYear", "titleCount AS previous"
    )
    return yearly.join(lagged, "releaseYear", "left").selectExpr(
        "releaseYear",
        "titleCount",
        "cumulativeCount",
        "titleCount - coalesce(previous, 0) AS changeFromPrevious",
        "medianRating",
        "medianRuntime",
    )


def genre_trends(gold: DataFrame) -> DataFrame:
    """Compute movie count, share of the decade's movies and mean rating per decade and genre."""
    # Append a null genre to every movie to compute the decade total in the same pass.
    genre = explode(array_append(list_items("genres"), None))
    decade_total = F.max("titleCount").over(Window.partitionBy("decade"))
    return (
        gold.withColumn("genre", genre)
        .groupBy("decade", "genre")
        .agg(row_count("titleCount"), avg("imdbRating").alias("avgImdbRating"))
        .withColumn("decadeShare", col("titleCount") / decade_total)
        .filter(isnotnull("genre"))
        .select("decade", "genre", "titleCount", "decadeShare", "avgImdbRating")
    )


def country_coproductions(gold: DataFrame) -> DataFrame:
    """Compute co-production count, mean rating and first and last year per country pair."""
    # Many movies share a country list, so pre-aggregate to explode each distinct list only once.
    country_list_stats = gold.groupBy("productionCountries").agg(
        row_count("titleCount"),
        F.sum("imdbRating").alias("ratingSum"),
        count("imdbRating").alias("rated"),
        F.min("releaseYear").alias("firstYear"),
        F.max("releaseYear").alias("lastYear"),
    )
    country_pairs = (
        country_list_stats.withColumn(
            "countries", array_sort(list_items("productionCountries"))
        )
        .selectExpr("*", "posexplode(countries) AS (index, countryA)")
        .selectExpr(
            "*", "explode(slice(countries, index + 2, size(countries))) AS countryB"
        )
    )
    return country_pairs.groupBy("countryA", "countryB").agg(
        F.sum("titleCount").alias("titleCount"),
        try_divide(F.sum("ratingSum"), F.sum("rated")).alias("avgImdbRating"),
        F.min("firstYear").alias("firstYear"),
        F.max("lastYear").alias("lastYear"),
    )


def certification_runtime_crosstab(gold: DataFrame) -> DataFrame:
    """Cross-tabulate age certification by runtime bucket, with each row's share of all movies."""
    buckets = zip(_BUCKET_COLUMNS, (UNKNOWN_RUNTIME, *RUNTIME_BUCKETS), strict=True)
    bucket_col = col("runtimeBucket")
    counts = [count_if(bucket_col == label).alias(name) for name, label in buckets]
    crosstab, total_count = materialize_with_count(
        gold.groupBy("ageCertification").agg(*counts, row_count("titleCount")),
        F.sum("titleCount"),
    )
    return crosstab.withColumn("share", try_divide("titleCount", lit(total_count)))


def top_movies_per_year(
    gold: DataFrame, top_n: int = 10, min_votes: int = 1000
) -> DataFrame:
    """Return each year's `top_n` highest-rated distinct movies with at least `min_votes` votes."""
    rated = filter_not_null(gold, "releaseYear", "imdbRating")
    eligible = rated.filter(col("imdbVotes") >= min_votes)
    deduplicated = best_per_key(eligible, ["title", "releaseYear"], _MOVIE_RANKING)
    ranked = top_per_key(deduplicated, ["releaseYear"], _MOVIE_RANKING, top_n)
    return ranked.select("releaseYear", "place", "title", "imdbRating", "imdbVotes")


def measure_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of rating, votes and runtime per decade using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    measures = ["imdbRating", "imdbVotes", "runtimeMinutes"]
    unpivoted = filter_not_null(
        gold.unpivot("decade", measures, "measure", "value"), "value"
    )
    estimates = percentile_approx("value", [p / 100 for p in percentiles], accuracy)
    aggregated = unpivoted.groupBy("decade", "measure").agg(
        row_count("valueCount"),
        map_from_arrays(
            complex_literal(list(percentiles), "array<int>"), estimates
        ).alias("quantiles"),
    )
    quantiles = aggregated.selectExpr("*", "explode(quantiles) AS (percent, estimate)")
    return quantiles.select("decade", "measure", "percent", "valueCount", "estimate")
