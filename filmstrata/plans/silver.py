"""The silver layer: typed, deduplicated movies from each source, and the two linked.

The steps are lazy transformations of raw text tables. Those that return candidates hold no state,
so the streaming jobs use them as they are.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmstrata.functions.building import built_once
from filmstrata.functions.dates import year_with_fallback
from filmstrata.functions.numbers import parse_count, parse_digits, parse_duration
from filmstrata.functions.text import (
    extract_id,
    match_key,
    normalize_code,
    strip_rank_prefix,
)
from filmstrata.operators.cleaning import (
    blank_to_null,
    drop_placeholder_rows,
    filter_category,
    filter_not_null,
)
from filmstrata.operators.dedup import Preference, best_per_key, first_per_group
from filmstrata.operators.joins import (
    FallbackKey,
    fallback_join,
    left_enrich,
    match_flag,
    coalesce_matched,
)
from filmstrata.operators.schema import (
    camel_case_names,
    cast_columns,
    conform_columns,
    optional_column,
    require_columns,
)

CATALOG_TABLE = "silver.catalog_movies"
RATINGS_TABLE = "silver.ratings_movies"
MOVIES_TABLE = "silver.movies"
DIRECTORS_TABLE = "silver.first_directors"

MOVIE_KEY = ("titleNorm", "releaseYear")
MOVIE_LINK = FallbackKey(identifier="imdbId", fallback=MOVIE_KEY)

# A listing's descriptive columns, in the order in which they tell otherwise equal listings apart.
DETAIL_COLUMNS = (
    "runtimeMinutes",
    "ageCertification",
    "genres",
    "productionCountries",
    "tmdbScore",
    "tmdbPopularity",
    "showType",
    "description",
)
FACT_DETAIL_COLUMNS = DETAIL_COLUMNS[:-1]

BEST_RATING = Preference(
    highest=("imdbRating", "imdbVotes"),
    lowest=("imdbId", "fileYear", "title", "runtimeMinutes"),
)
FIRST_DIRECTOR = Preference(lowest=("personId", "director"))

# The raw columns that hold plain numbers, and their types.
TITLE_NUMERIC_TYPES = {
    "releaseYear": "int",
    "imdbScore": "double",
    "tmdbPopularity": "double",
    "tmdbScore": "double",
}
CREDIT_NUMERIC_TYPES = {"personId": "bigint"}
RATING_NUMERIC_TYPES = {"year": "int", "rating": "double"}

# Age certifications that are often written without their hyphen, and the code for none.
CERTIFICATION_ALIASES = {"PG13": "PG-13", "TVMA": "TV-MA", "NC17": "NC-17"}
NOT_RATED = "NR"

# The form of a movie's id on the ratings site.
RATINGS_ID_PATTERN = "tt[0-9]+"


class RawTables(NamedTuple):
    """The raw text tables that the silver layer is built from."""

    titles: DataFrame
    credits: DataFrame
    ratings: DataFrame


@built_once
def certification(text: Column | str) -> Column:
    """The standard spelling of an age certification. Never null."""
    return normalize_code(text, CERTIFICATION_ALIASES, NOT_RATED)


def ratings_id(link: Column | str) -> Column:
    """The movie id in a link to the ratings site; the empty string if the link has none."""
    return extract_id(link, RATINGS_ID_PATTERN)


def normalize_raw_table(raw: DataFrame) -> DataFrame:
    """The first step for every raw table: lowerCamelCase names, and trimmed text or null."""
    return blank_to_null(camel_case_names(raw))


def validate_numeric_columns(raw: RawTables) -> None:
    """Raise `BadNumberError` if a numeric column holds a value that would silently become null."""
    for table, types in zip(
        raw,
        (TITLE_NUMERIC_TYPES, CREDIT_NUMERIC_TYPES, RATING_NUMERIC_TYPES),
        strict=True,
    ):
        rows = camel_case_names(table)
        cast_columns(rows, _existing_column_types(types, rows), strict=True)


def _existing_column_types(types: dict[str, str], df: DataFrame) -> dict[str, str]:
    return {name: data_type for name, data_type in types.items() if name in df.columns}


def with_title_key(df: DataFrame) -> DataFrame:
    """Clean `title`, drop the rows where it is junk and add `titleNorm`."""
    titled = drop_placeholder_rows(
        df.withColumn("title", strip_rank_prefix("title")), "title"
    )
    return titled.withColumn("titleNorm", match_key("title"))


def typed_credits(credits: DataFrame, *carried: str) -> DataFrame:
    """Every credit, tidied and typed: (id, personId, name, role)."""
    typed = cast_columns(normalize_raw_table(credits), CREDIT_NUMERIC_TYPES)
    return typed.select("id", "personId", "name", "role", *carried)


def clean_credits(credits: DataFrame, *carried: str) -> DataFrame:
    """The typed credits that name a title."""
    return filter_not_null(typed_credits(credits, *carried), "id")


def person_credits(credits: DataFrame) -> DataFrame:
    """The clean credits that also name a person."""
    return filter_not_null(clean_credits(credits), "personId")


def first_directors(credits: DataFrame, *carried: str) -> DataFrame:
    """One director per title, the one with the smallest person id: (id, personId, director).

    Here and below, `carried` names raw columns that are to stay on the rows.
    """
    directors = filter_category(clean_credits(credits, *carried), "role", "DIRECTOR")
    named = directors.selectExpr("id", "personId", "name AS director", *carried)
    return first_per_group(named, ["id"], FIRST_DIRECTOR)


def catalog_candidates(titles: DataFrame, *carried: str) -> DataFrame:
    """Every catalog listing of a movie with a usable title, cleaned and typed."""
    typed = cast_columns(normalize_raw_table(titles), TITLE_NUMERIC_TYPES)
    return conform_columns(
        with_title_key(filter_category(typed, "type", "MOVIE")),
        {
            "catalogId": "id",
            "title": "title",
            "titleNorm": "titleNorm",
            "showType": "type",
            "description": "description",
            "releaseYear": "releaseYear",
            "ageCertification": certification("ageCertification"),
            "runtimeMinutes": parse_digits("runtime"),
            "genres": "genres",
            "productionCountries": "productionCountries",
            "imdbId": "imdbId",
            "imdbScore": "imdbScore",
            "imdbVotes": parse_count("imdbVotes"),
            "tmdbPopularity": "tmdbPopularity",
            "tmdbScore": "tmdbScore",
            **{name: name for name in carried},
        },
    )


def best_listing_preference(details: Sequence[str]) -> Preference:
    """Which listing of a movie is kept, spelled out far enough to settle the columns `details`.

    The whole order leaves no ties, so results never depend on row order. Stopping after the last
    detail that a job uses gives that job the same values, and the later columns are not read.
    """
    used = max((DETAIL_COLUMNS.index(name) + 1 for name in details), default=0)
    return Preference(
        highest=("imdbScore", "imdbVotes"),
        lowest=("catalogId", "imdbId", "title", *DETAIL_COLUMNS[:used]),
    )


def catalog_movies(
    titles: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """The best listing of each title and year, for a job that uses the given `details`."""
    return best_per_key(
        catalog_candidates(titles), MOVIE_KEY, best_listing_preference(details)
    )


def with_director(movies: DataFrame, directors: DataFrame) -> DataFrame:
    """Append to catalog movies their `director` from the result of `first_directors`."""
    lookup = conform_columns(directors, {"catalogId": "id", "director": "director"})
    return left_enrich(movies, lookup, ["catalogId"]).select(
        *movies.columns, "director"
    )


def silver_catalog(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Catalog movies, one per title and year, each with at most one director."""
    return with_director(catalog_movies(titles), first_directors(credits))


def ratings_candidates(merged: DataFrame, *carried: str) -> DataFrame:
    """Every ratings row with a usable title, cleaned and typed.

    The source may lack its duration, rating, votes or link; what derives from them is then null.
    """
    rows = require_columns(
        normalize_raw_table(merged), ["title", "year", "releaseDate", "fileYear"]
    )
    return conform_columns(
        with_title_key(
            cast_columns(rows, _existing_column_types(RATING_NUMERIC_TYPES, rows))
        ),
        {
            "title": "title",
            "titleNorm": "titleNorm",
            "releaseYear": year_with_fallback("releaseDate", "year"),
            "runtimeMinutes": optional_column(rows, "duration", parse_duration, "int"),
            "imdbRating": optional_column(rows, "rating", col, "double"),
            "imdbVotes": optional_column(rows, "votes", parse_count, "bigint"),
            "imdbId": optional_column(rows, "movieLink", ratings_id, "string"),
            "fileYear": "fileYear",
            **{name: name for name in carried},
        },
    )


def silver_ratings(merged: DataFrame) -> DataFrame:
    """Rated movies, one per title and year across all year folders."""
    return best_per_key(ratings_candidates(merged), MOVIE_KEY, BEST_RATING)


def with_resolved_ratings(linked: DataFrame) -> DataFrame:
    """Settle the rating, votes and match flag of catalog rows joined to their ratings rows.

    Rating and votes fall back to the catalog's separately, so a row may mix the two sources.
    """
    return linked.withColumns(
        {
            "imdbRating": coalesce_matched("imdbRating", "imdbScore"),
            "imdbVotes": coalesce_matched("imdbVotes", "imdbVotes"),
            "hasImdbMatch": match_flag(MOVIE_LINK),
        }
    )


def silver_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalog movie, once for each ratings row that it links to and at least once.

    A movie with an id links by that id alone, even if the id finds nothing.
    """
    linked = fallback_join(drop_placeholder_rows(catalog, "title"), ratings, MOVIE_LINK)
    return with_resolved_ratings(linked).select(
        "catalogId",
        "title",
        "releaseYear",
        "runtimeMinutes",
        "ageCertification",
        "director",
        "genres",
        "productionCountries",
        "showType",
        "imdbId",
        "imdbRating",
        "imdbVotes",
        "tmdbPopularity",
        "tmdbScore",
        "hasImdbMatch",
    )
