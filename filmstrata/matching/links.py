"""Record linkage between the cleaned catalog and ratings: diagnostics and extra match strategies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    exists,
    expr,
    length,
    levenshtein,
    lit,
    min_by,
    struct,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.text import bare_letters, words
from filmstrata.operators.dedup import Preference, best_per_key
from filmstrata.operators.edit_join import edit_distance_join
from filmstrata.operators.joins import (
    LINK_KEY,
    fallback_inner_join,
    fallback_anti_join,
    left_enrich,
)
from filmstrata.operators.schema import union_labelled
from filmstrata.plans.silver import MOVIE_KEY, MOVIE_LINK
from filmstrata.scratch import materialize

_MOST_VOTED = Preference(highest=("imdbVotes",), lowest=MOVIE_KEY)
_CLOSEST = Preference(
    lowest=("editDistance", "yearGap", "matchedTitleNorm", "matchedYear")
)


def _lookup_by_id_and_title(movies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a (`LINK_KEY`, value) lookup by id (`viaId`) and by title and year (`viaTitle`)."""
    link_keys = {
        "viaId": MOVIE_LINK.by_identifier(),
        "viaTitle": MOVIE_LINK.by_fallback(),
    }
    # Salt null join keys with a value that never matches, so they do not all land in one task.
    null_key_salt = F.hash(*MOVIE_KEY).cast("string")
    for name, link_key in link_keys.items():
        keyed_movies = movies.withColumn(LINK_KEY, coalesce(link_key, null_key_salt))
        movies = left_enrich(keyed_movies, lookup.toDF(LINK_KEY, name), [LINK_KEY])
    return movies.drop(LINK_KEY)


def _known_links(links: DataFrame) -> DataFrame:
    return links.select(LINK_KEY).distinct().withColumn("known", lit(True))


def link_outcomes(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the movies matched by id, matched by title, or unmatched, per release year.

    `idMissTitleHit` counts movies that would match by title but are blocked by a stale id.
    """
    outcome = expr(
        "CASE WHEN viaId THEN 'byId' WHEN viaTitle AND imdbId IS NULL THEN 'byTitle' "
        "WHEN viaTitle THEN 'idMissTitleHit' ELSE 'unmatched' END"
    )
    outcome_names = ("byId", "byTitle", "idMissTitleHit", "unmatched")
    counts = [expr(f"count_if(outcome = '{name}') AS {name}") for name in outcome_names]
    return (
        _lookup_by_id_and_title(catalog, _known_links(MOVIE_LINK.offered(ratings)))
        .withColumn("outcome", outcome)
        .groupBy("releaseYear")
        .agg(row_count("movies"), *counts)
        .withColumn("matchRate", expr("(byId + byTitle) / movies"))
    )


def link_by_priority(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Match each movie to at most one ratings row by id, falling back to title and year.

    If several ratings rows share the movie's id, the one with the most votes is used.
    """
    deduped_ratings = best_per_key(MOVIE_LINK.offered(ratings), [LINK_KEY], _MOST_VOTED)
    lookup = deduped_ratings.select(
        LINK_KEY, struct(*MOVIE_KEY, "imdbRating", "imdbVotes")
    )
    linked = _lookup_by_id_and_title(catalog, lookup).withColumn(
        "hit", coalesce("viaId", "viaTitle")
    )
    return linked.selectExpr(
        *MOVIE_KEY,
        "catalogId",
        "CASE WHEN viaId IS NOT NULL THEN 'id' WHEN viaTitle IS NOT NULL THEN 'title_year' "
        "ELSE 'none' END AS route",
        "hit.titleNorm AS matchedTitleNorm",
        "hit.releaseYear AS matchedYear",
        "coalesce(hit.imdbRating, imdbScore) AS imdbRating",
        "coalesce(hit.imdbVotes, imdbVotes) AS imdbVotes",
    )


def unlinked_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ratings rows that no catalog movie links to."""
    flagged = _lookup_by_id_and_title(ratings, _known_links(MOVIE_LINK.sought(catalog)))
    return flagged.filter("viaId IS NULL AND viaTitle IS NULL").select(*ratings.columns)


def shared_id_conflicts(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find ids with multiple titles or years in one source and count the extra fact rows they add."""
    sources = {"catalog": catalog.select("imdbId"), "ratings": ratings.select("imdbId")}
    return (
        union_labelled(sources, "source")
        .filter("imdbId <> ''")
        .groupBy("imdbId")
        .agg(*(expr(f"count_if(source = '{name}') AS {name}Rows") for name in sources))
        .filter("catalogRows > 1 OR ratingsRows > 1")
        .withColumn("extraGoldRows", expr("catalogRows * greatest(ratingsRows - 1, 0)"))
    )


def source_disagreement(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize rating and runtime differences between matched rows, per release year."""
    pairs = fallback_inner_join(catalog, ratings, MOVIE_LINK)
    return (
        pairs.withColumn("gap", expr("abs(imdbScore - matched_imdbRating)"))
        .groupBy("releaseYear")
        .agg(
            row_count("pairs"),
            expr("count(gap) AS ratedPairs"),
            expr("avg(imdbScore) FILTER (WHERE gap IS NOT NULL) AS meanCatalogScore"),
            expr(
                "avg(matched_imdbRating) FILTER (WHERE gap IS NOT NULL) AS meanRating"
            ),
            expr("avg(gap) AS meanAbsGap"),
            expr(
                "count_if(runtimeMinutes <> matched_runtimeMinutes) AS runtimeConflicts"
            ),
        )
    )


def find_suspicious_id_links(
    catalog: DataFrame, ratings: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find movies that likely get another movie's rating because of an incorrect id.

    A link conflicts if the titles share no word of four or more letters, their `bare_letters` forms
    are over `max_edits` edits apart, and either the runtimes differ or the year gap exceeds one.
    Returns one row per movie with `links` and `conflicts` counts and the first conflicting title.
    """
    title_columns = "titleNorm", "matched_titleNorm"
    shared_words = array_intersect(*map(words, title_columns))
    is_conflict = (
        expr(
            "titleNorm <> matched_titleNorm AND (runtimeMinutes <> matched_runtimeMinutes "
            "OR abs(bigint(releaseYear) - matched_releaseYear) > 1)"
        )
        & ~exists(shared_words, lambda word: length(word) >= 4)
        & (levenshtein(*map(bare_letters, title_columns), max_edits) < 0)
    )
    return (
        fallback_inner_join(catalog, ratings, MOVIE_LINK)
        .withColumn("conflict", when(is_conflict, col("matched_titleNorm")))
        .groupBy(*MOVIE_KEY, "imdbId")
        .agg(
            row_count("links"),
            count("conflict").alias("conflicts"),
            F.min("conflict").alias("firstConflict"),
        )
        .filter("conflicts > 0")
    )


def fuzzy_title_join(
    left: DataFrame, right: DataFrame, max_edits: int, max_year_gap: int
) -> DataFrame:
    """Join (title, year, ...) rows that are within `max_edits` edits and `max_year_gap` years.

    Returns the columns of `left`, the columns of `right`, and `editDistance`. The output can be
    much larger than the inputs, so include any needed columns up front instead of joining later.
    """

    def to_join_input(df: DataFrame) -> DataFrame:
        year = df[1].cast("bigint").alias("block")
        return df.select(df[0].alias("text"), year, struct(df.columns[1:]).alias("tag"))

    candidate_years = expr(
        f"explode(sequence(block - {max_year_gap}, block + {max_year_gap}))"
    )
    exploded_right = to_join_input(right).withColumn("block", candidate_years)
    return edit_distance_join(
        to_join_input(left), exploded_right, max_edits, distinct=False
    ).select(
        col("leftText").alias(left.columns[0]),
        "leftTag.*",
        col("rightText").alias(right.columns[0]),
        "rightTag.*",
        "editDistance",
    )


def fuzzy_title_links(
    catalog: DataFrame, ratings: DataFrame, max_edits: int = 2, max_year_gap: int = 1
) -> DataFrame:
    """Return the best fuzzy title and year match for unmatched movies, with a candidate count."""
    rating_keys = materialize(ratings.select(*MOVIE_KEY, "imdbId"))
    unmatched = fallback_anti_join(catalog, rating_keys, MOVIE_LINK).select(*MOVIE_KEY)
    join_inputs = (
        materialize(unmatched.distinct()),
        rating_keys.select(*MOVIE_KEY).distinct(),
    )
    pairs = (
        fuzzy_title_join(*join_inputs, max_edits, max_year_gap)
        .toDF(*MOVIE_KEY, "matchedTitleNorm", "matchedYear", "editDistance")
        .withColumn("yearGap", expr("abs(releaseYear - matchedYear)"))
    )
    candidate = struct("matchedTitleNorm", "matchedYear", "editDistance")
    return (
        pairs.groupBy(*MOVIE_KEY)
        .agg(
            min_by(candidate, _CLOSEST.rank_key()).alias("best"),
            row_count("candidates"),
        )
        .select(*MOVIE_KEY, "best.*", "candidates")
    )
