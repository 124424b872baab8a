"""Table-level audits of raw data: rows dropped by cleaning and cross-table consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.dates import year_with_fallback
from filmstrata.functions.text import (
    is_category,
    is_junk,
    match_key,
    strip_rank_prefix,
    trimmed_or_null,
)
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.counts import heavy_hitters
from filmstrata.operators.schema import cast_columns, union_labelled
from filmstrata.plans import silver
from filmstrata.plans.silver import MOVIE_KEY
from filmstrata.session import run_concurrently


def silver_row_funnel(titles: DataFrame, merged_ratings: DataFrame) -> DataFrame:
    """Count the raw rows dropped by each successive cleaning rule and those kept, per source."""

    def build_funnel(df: DataFrame, is_movie: Column, year: Column) -> DataFrame:
        title = strip_rank_prefix("title")
        key = when(is_movie & ~is_junk(title), struct(match_key(title), year))
        key_counts = df.groupBy(is_movie.alias("isMovie"), key.alias("key")).agg(
            row_count("n")
        )
        return key_counts.agg(
            expr("sum(n) AS rawRows"),
            expr("sum(if(isMovie, 0, n)) AS notMovie"),
            expr("sum(if(isMovie AND key IS NULL, n, 0)) AS junkTitle"),
            expr("sum(nvl2(key, n - 1, 0)) AS duplicates"),
            expr("count(key) AS kept"),
        )

    listings = cast_columns(
        silver.normalize_raw_table(titles), silver.TITLE_NUMERIC_TYPES
    )
    ratings = cast_columns(silver.normalize_raw_table(merged_ratings), {"year": "int"})
    funnels = {
        "catalog": build_funnel(
            listings, is_category("type", "MOVIE"), col("releaseYear")
        ),
        "ratings": build_funnel(
            ratings, lit(True), year_with_fallback("releaseDate", "year")
        ),
    }
    return union_labelled(funnels, "source").fillna(0)


def duplicate_groups(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return duplicated (title, year) keys. Multiple IMDb ids suggest different movies."""
    candidates = {
        "catalog": silver.catalog_candidates(titles).withColumnRenamed(
            "imdbScore", "score"
        ),
        "ratings": silver.ratings_candidates(ratings).withColumnRenamed(
            "imdbRating", "score"
        ),
    }
    return (
        union_labelled(candidates, "source")
        .groupBy("source", *MOVIE_KEY)
        .agg(
            row_count("candidates"),
            expr("count(DISTINCT nullif(imdbId, '')) AS distinctImdbIds"),
            F.min("score").alias("lowestScore"),
            F.max("score").alias("highestScore"),
        )
        .filter("candidates > 1")
    )


def credit_integrity(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the title ids that have no listing, no credits or no director."""
    is_director = is_category("role", "DIRECTOR").alias("directs")
    tables = {
        "titles": filter_not_null(silver.normalize_raw_table(titles), "id").select(
            "id"
        ),
        "credits": silver.clean_credits(credits).select("id", is_director),
    }
    id_counts = (
        union_labelled(tables, "origin")
        .groupBy("id")
        .agg(
            expr("count_if(origin = 'titles') AS titleRows"),
            expr("count_if(origin = 'credits') AS creditRows"),
            expr("count_if(directs) AS directorRows"),
        )
    )
    problem = expr(
        "CASE WHEN titleRows = 0 THEN 'no_title' WHEN creditRows = 0 THEN 'no_credits' "
        "WHEN directorRows = 0 THEN 'no_director' END AS problem"
    )
    return filter_not_null(
        id_counts.select("id", problem, "titleRows", "creditRows"), "problem"
    )


def ratings_family_reconcile(
    listing: DataFrame, details: DataFrame, merged: DataFrame
) -> DataFrame:
    """Reconcile movie ids in the merged ratings against listing and details, per year folder."""
    movie_id = trimmed_or_null(silver.ratings_id("movie_link"))
    families = {
        name: df.select("file_year", movie_id).toDF("fileYear", "id")
        for name, df in {
            "listing": listing,
            "details": details,
            "merged": merged,
        }.items()
    }
    id_counts = (
        union_labelled(families, "family")
        .groupBy("fileYear", "id")
        .agg(*(expr(f"count_if(family = '{name}') AS {name}") for name in families))
    )
    return id_counts.groupBy("fileYear").agg(
        *(
            expr(f"count(id) FILTER (WHERE {name} > 0) AS {name}Ids")
            for name in families
        ),
        expr("count(id) FILTER (WHERE merged = 0) AS missingFromMerged"),
        expr("count(id) FILTER (WHERE listing + details = 0) AS onlyInMerged"),
        expr("sum(if(id IS NULL, listing + details + merged, 0)) AS rowsWithoutId"),
    )


def find_hot_keys(raw: silver.RawTables, min_share: float = 0.005) -> DataFrame:
    """Find join and deduplication key values that occur in at least `min_share` of rows."""

    def find_hot_titles(df: DataFrame) -> DataFrame:
        return heavy_hitters(silver.with_title_key(df), "titleNorm", min_share)

    jobs = {
        "credit_title_id": lambda: heavy_hitters(
            silver.normalize_raw_table(raw.credits), "id", min_share
        ),
        "catalog_title": lambda: find_hot_titles(raw.titles),
        "ratings_title": lambda: find_hot_titles(raw.ratings),
    }
    results = run_concurrently(raw.titles.sparkSession, list(jobs.values()))
    hot_keys = union_labelled(dict(zip(jobs, results, strict=True)), "field")
    return hot_keys.toDF("field", "keyValue", "fieldRows", "estimate")
