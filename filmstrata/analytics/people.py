"""Aggregations over the people in the catalog.

Unless noted otherwise, `credits` comes from `silver.person_credits` and `catalog` holds cleaned
catalog movies. Credits are deduplicated by title and person before any join, so skewed keys (a
very large cast or a heavily credited person) are spread across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    min_by,
    try_divide,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.dates import decade
from filmstrata.functions.text import is_category
from filmstrata.operators.cleaning import filter_category, filter_not_null
from filmstrata.operators.dedup import Preference
from filmstrata.operators.joins import left_enrich, splittable_join
from filmstrata.operators.schema import union_labelled
from filmstrata.plans.silver import MOVIE_KEY, typed_credits
from filmstrata.scratch import materialize

_MOST_FREQUENT_NAME = Preference(highest=("uses",), lowest=("name",))

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

# Director lists are built in range buckets of 2**16 consecutive person ids.
_STRETCH_BITS = 16


def _filter_by_role(credits: DataFrame, role: str) -> DataFrame:
    return filter_category(credits, "role", role).select("id", "personId")


def director_careers(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute movie count, active years, longest gap and mean score per director or co-director."""
    directors = (
        _filter_by_role(credits, "DIRECTOR")
        .distinct()
        .withColumnRenamed("id", "catalogId")
    )
    # Pre-aggregate to avoid join fan-out when an id has many movies and many directors.
    catalog_stats = catalog.groupBy("catalogId", "releaseYear").agg(
        row_count("movies"),
        F.sum("imdbScore").alias("scoreSum"),
        count("imdbScore").alias("scored"),
    )
    yearly_stats = (
        splittable_join(catalog_stats, directors, ["catalogId"])
        .groupBy("personId", "releaseYear")
        .agg(*(F.sum(name).alias(name) for name in ("movies", "scoreSum", "scored")))
    )
    previous_year = lag("releaseYear").over(
        Window.partitionBy("personId").orderBy("releaseYear")
    )
    return (
        yearly_stats.withColumn(
            "gap", col("releaseYear").cast("bigint") - previous_year
        )
        .groupBy("personId")
        .agg(
            F.sum("movies").alias("movies"),
            F.min("releaseYear").alias("firstYear"),
            F.max("releaseYear").alias("lastYear"),
            F.max("gap").try_cast("int").alias("longestGap"),
            try_divide(F.sum("scoreSum"), F.sum("scored")).alias("avgImdbScore"),
        )
    )


def director_actor_pairs(credits: DataFrame, min_titles: int = 2) -> DataFrame:
    """Return director-actor pairs that share at least `min_titles` titles.

    Only each title's first director (lowest person id) is considered.
    """
    first_directors = materialize(
        _filter_by_role(credits, "DIRECTOR")
        .groupBy("id")
        .agg(F.min("personId").alias("directorId"))
    )
    actors = (
        _filter_by_role(credits, "ACTOR")
        .distinct()
        .withColumnRenamed("personId", "actorId")
    )
    pairs = (
        splittable_join(actors, first_directors, ["id"])
        .filter("actorId <> directorId")
        .groupBy("directorId", "actorId")
        .agg(row_count("sharedTitles"))
        .filter(col("sharedTitles") >= min_titles)
    )
    title_counts = first_directors.groupBy("directorId").agg(row_count("directed"))
    return left_enrich(pairs, title_counts, ["directorId"]).selectExpr(
        "directorId",
        "actorId",
        "sharedTitles",
        "sharedTitles / directed AS directorShare",
    )


def person_dimension(raw_credits: DataFrame) -> DataFrame:
    """Build one row per person id with their most frequent name, title and namesake counts."""
    credits = filter_not_null(typed_credits(raw_credits), "personId")
    canonical_names = materialize(
        filter_not_null(credits, "name")
        .groupBy("personId", "name")
        .agg(row_count("uses"))
        .groupBy("personId")
        .agg(
            min_by("name", _MOST_FREQUENT_NAME.rank_key()).alias("name"),
            row_count("spellings"),
        )
    )
    namesake_counts = canonical_names.groupBy("name").agg(
        expr("count(*) - 1 AS namesakes")
    )
    title_counts = (
        credits.groupBy("personId", "id")
        .agg(bool_or(is_category("role", "DIRECTOR")).alias("directs"))
        .groupBy("personId")
        .agg(
            expr("count(id) AS titles"),
            expr("count(id) FILTER (WHERE directs) AS directedTitles"),
        )
    )
    return (
        title_counts.join(
            left_enrich(canonical_names, namesake_counts, ["name"]), "personId", "left"
        )
        .fillna(0, ["spellings", "namesakes"])
        .select(
            "personId", "name", "spellings", "titles", "directedTitles", "namesakes"
        )
    )


def movie_credit_summary(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each movie's actor count, director count and concatenated director names."""
    is_director = is_category("role", "DIRECTOR")
    person_roles = credits.groupBy(col("id").alias("catalogId"), "personId").agg(
        bool_or(is_category("role", "ACTOR")).alias("acts"),
        bool_or(is_director).alias("directs"),
        F.min(when(is_director, col("name"))).alias("director"),
    )
    # Two-stage aggregation: sort and concatenate names per person id range so a very long list is
    # built across many tasks. The final stage only concatenates each title's partial results.
    bucket = expr(
        f"if(director IS NULL, NULL, shiftright(personId, {_STRETCH_BITS})) stretch"
    )
    bucket_summaries = person_roles.groupBy("catalogId", bucket).agg(
        count_if("acts").alias("actors"),
        count_if("directs").alias("directors"),
        expr("listagg(director, '; ') WITHIN GROUP (ORDER BY personId) AS names"),
    )
    title_summaries = bucket_summaries.groupBy("catalogId").agg(
        F.sum("actors").alias("actorCount"),
        F.sum("directors").alias("directorCount"),
        expr("listagg(names, '; ') WITHIN GROUP (ORDER BY stretch) AS directors"),
    )
    return (
        left_enrich(catalog, title_summaries, ["catalogId"])
        .select(*MOVIE_KEY, "catalogId", "actorCount", "directorCount", "directors")
        .fillna(0, ["actorCount", "directorCount"])
    )


def people_per_period(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate the distinct count of credited people per release year, per decade and overall.

    Credits are scanned once to build yearly HyperLogLog sketches, which are merged for the rollups.
    """
    release_years = catalog.select(
        col("catalogId").alias("id"), "releaseYear"
    ).distinct()
    sketches = materialize(
        splittable_join(credits, release_years, ["id"])
        .groupBy("releaseYear")
        .agg(hll_sketch_agg("personId", _SKETCH_BITS).alias("sketch"))
    )
    approx_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("people")
    year = col("releaseYear")
    counts_by_level = {
        "year": sketches.groupBy(year.alias("period")).agg(approx_count),
        "decade": sketches.groupBy(decade(year).alias("period")).agg(approx_count),
        "total": sketches.agg(approx_count),
    }
    return union_labelled(counts_by_level, "level")
