"""Probabilistic record linkage for catalog movies without an id, trained on those that have one.

Movies linked by id are used to learn which title suffixes only denote an edition, such as
'(restored)', and the match weight of each comparison level (Fellegi and Sunter, 1969). Each
movie's match candidates are the ratings rows with a similar normalized title.
"""

import math
from collections import Counter
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
)

from filmstrata.functions.building import complex_literal
from filmstrata.functions.text import bare_letters
from filmstrata.learning.splits import IS_TRAINING, rows_to_predict, with_split
from filmstrata.matching.links import fuzzy_title_join
from filmstrata.operators.dedup import Preference, best_per_key
from filmstrata.operators.joins import left_enrich, null_safe_join, splittable_join
from filmstrata.plans.silver import MOVIE_KEY
from filmstrata.scratch import materialize
from filmstrata.session import run_concurrently

MAX_EDITS = 2
MAX_YEAR_GAP = 1

# Captures the last title suffix introduced by an opening parenthesis, a colon or a dash.
_TITLE_SUFFIX_PATTERN = r"(?s)\A.+((?: \(|: | - ).*)\z"

# Per feature: a SQL distance expression and the thresholds at which the next level starts.
_COMPARISON_FEATURES = {
    "title": ("editDistance / length(bareTitle)", (0.001, 0.12, 0.25)),
    "year": ("abs(bigint(releaseYear) - matchedYear)", (1, 2)),
    "runtime": ("abs(runtimeMinutes - offer.runtimeMinutes)", (1, 6, 31)),
    "rating": ("abs(imdbScore - offer.imdbRating)", (0.25, 0.55, 1.05)),
    "votes": ("abs(log1p(imdbVotes) - log1p(offer.imdbVotes))", (0.25, 0.75, 1.5)),
}

_MATCH_RANKING = Preference(
    highest=("identified", "logOdds", "matchedVotes"),
    lowest=("editDistance", "matchedTitleNorm", "matchedYear"),
)


def propose_links(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the best ratings match with log odds >= 0, if any, per unlabeled or held-out movie."""
    spark = catalog.sparkSession
    suffix = regexp_extract("titleNorm", _TITLE_SUFFIX_PATTERN, 1).alias("ending")
    common_cols = (*MOVIE_KEY, suffix, "runtimeMinutes", "imdbVotes")
    training_id = expr(f"if({IS_TRAINING}, imdbId, NULL) AS imdbId")
    split_catalog = with_split(catalog, isnotnull("imdbId"))
    inputs = [
        split_catalog.select(*common_cols, "imdbScore", "split", training_id),
        ratings.select(
            *common_cols, "imdbRating", expr("nullif(imdbId, '') AS imdbId")
        ),
    ]
    movies, rated_movies = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )

    editions = materialize(_find_edition_suffixes(movies, rated_movies))
    inputs = [
        _with_normalized_title(movies, editions),
        _build_match_targets(_with_normalized_title(rated_movies, editions)),
    ]
    sources, targets = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )

    # A movie whose id is missing from the ratings source provides no useful negative examples.
    labeled = splittable_join(
        sources, rated_movies.select("imdbId").distinct(), ["imdbId"], "left_semi"
    )
    # Candidate pairs outnumber the input rows, so aggregate or rank them without materializing.
    log_odds = _learn_log_odds(
        _compare_candidates(
            materialize(labeled), targets.filter("offer.identified = 1")
        )
    )
    scored_pairs = _compare_candidates(rows_to_predict(sources), targets).withColumn(
        "logOdds", log_odds
    )
    best_matches = best_per_key(
        scored_pairs.filter("logOdds >= 0"), MOVIE_KEY, _MATCH_RANKING
    )
    return null_safe_join(
        rows_to_predict(movies).select(*MOVIE_KEY, "split"),
        best_matches.select(*MOVIE_KEY, "matchedTitleNorm", "matchedYear"),
        MOVIE_KEY,
        "left",
    )


def _find_edition_suffixes(movies: DataFrame, rated_movies: DataFrame) -> DataFrame:
    """Return suffixes the other source omits for at least two linked ids and at least half."""

    def flag_omitted_suffixes(df: DataFrame, other_df: DataFrame) -> DataFrame:
        stem = expr("left(titleNorm, length(titleNorm) - length(ending)) AS stem")
        suffixed = df.filter("ending <> ''").select("imdbId", stem, _edition_key())
        linked = splittable_join(
            suffixed, other_df.select("imdbId").distinct(), ["imdbId"], "left_semi"
        )
        other_titles = other_df.selectExpr(
            "imdbId", "titleNorm AS stem", "true AS omitted"
        ).distinct()
        return left_enrich(linked, other_titles, ["imdbId", "stem"])

    return (
        flag_omitted_suffixes(movies, rated_movies)
        .unionByName(flag_omitted_suffixes(rated_movies, movies))
        .groupBy("edition")
        .agg(expr("count(omitted) >= greatest(2, count(*) / 2) AS isEdition"))
        .filter("isEdition")
    )


def _edition_key() -> Column:
    return bare_letters("ending").alias("edition")


def _with_normalized_title(records: DataFrame, editions: DataFrame) -> DataFrame:
    """Add `bareTitle`, the title stripped of edition suffix, accents, spaces and punctuation.

    Falls back to `titleNorm` if the result is empty.
    """
    title = expr(
        "if(isEdition, left(titleNorm, length(titleNorm) - length(ending)), titleNorm)"
    )
    normalized = coalesce(nullif(bare_letters(title), lit("")), "titleNorm")
    flagged = left_enrich(records.select("*", _edition_key()), editions, ["edition"])
    return flagged.withColumn("bareTitle", normalized).drop(
        "ending", "edition", "isEdition"
    )


def _build_match_targets(rated_movies: DataFrame) -> DataFrame:
    """Return each ratings row as a struct keyed by normalized title and release year."""
    return rated_movies.withColumn(
        "identified", expr("int(imdbId IS NOT NULL)")
    ).selectExpr(
        "bareTitle AS matchedTitle", "releaseYear AS matchedYear", "struct(*) AS offer"
    )


def _compare_candidates(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Generate candidate pairs and compute their comparison levels.

    Normalized titles must match exactly (in any year) or fuzzily (within `MAX_YEAR_GAP` years).
    """
    exact_pairs = splittable_join(
        sources.selectExpr("*", "bareTitle AS matchedTitle", "0 AS editDistance"),
        targets,
        ["matchedTitle"],
    )
    join_keys = ["bareTitle", "releaseYear"]
    reordered = sources.select(*join_keys, *sources.drop(*join_keys).columns)
    fuzzy_pairs = fuzzy_title_join(reordered, targets, MAX_EDITS, MAX_YEAR_GAP).filter(
        "editDistance > 0"
    )
    return exact_pairs.unionByName(fuzzy_pairs).selectExpr(
        *MOVIE_KEY,
        "split",
        "imdbId",
        "offer.titleNorm AS matchedTitleNorm",
        "matchedYear",
        "offer.identified",
        "offer.imdbVotes AS matchedVotes",
        "editDistance",
        "imdbId = offer.imdbId AS isMatch",
        *(
            f"{_comparison_level_sql(*feature)} AS {name}Level"
            for name, feature in _COMPARISON_FEATURES.items()
        ),
    )


def _comparison_level_sql(distance_sql: str, thresholds: tuple[float, ...]) -> str:
    """Return SQL that bins a distance into a comparison level: 0 if null, otherwise 1 and up."""
    thresholds_met = " + ".join(
        f"int({distance_sql} >= {threshold})" for threshold in thresholds
    )
    return f"coalesce(1 + {thresholds_met}, 0)"


def _learn_log_odds(training_pairs: DataFrame) -> Column:
    """Fit a match weight per comparison level and return an expression for a pair's log odds."""
    level_cols = [f"{name}Level" for name in _COMPARISON_FEATURES]
    # Safe to collect: there are only a few thousand level combinations, regardless of pair count.
    patterns = (
        training_pairs.filter("isMatch IS NOT NULL")
        .groupBy("isMatch", *level_cols)
        .count()
        .collect()
    )
    class_totals, level_counts = Counter(), Counter()
    for pattern in patterns:
        class_totals[pattern.isMatch] += pattern["count"]
        for level_col in level_cols:
            level_counts[pattern.isMatch, level_col, pattern[level_col]] += pattern[
                "count"
            ]

    def compute_match_weight(level_col: str, num_levels: int) -> Column:
        def estimate_likelihood(is_match: bool, level: int) -> float:
            return (level_counts[is_match, level_col, level] + 1) / (
                class_totals[is_match] + num_levels
            )

        ratios = (
            estimate_likelihood(True, level) / estimate_likelihood(False, level)
            for level in range(num_levels)
        )
        return get(
            complex_literal(list(map(math.log, ratios)), "array<double>"), level_col
        )

    prior = lit(math.log((class_totals[True] + 1) / (class_totals[False] + 1)))
    levels_per_feature = [
        len(thresholds) + 2 for _, thresholds in _COMPARISON_FEATURES.values()
    ]
    return reduce(add, map(compute_match_weight, level_cols, levels_per_feature), prior)
