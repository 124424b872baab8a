"""Row-level lineage: the source files for each fact row's title, director and rating."""

from pyspark.sql import DataFrame

from filmstrata.operators.dedup import best_per_key
from filmstrata.operators.joins import fallback_join, left_enrich
from filmstrata.plans import bronze, silver
from filmstrata.plans.layout import LAYOUT, Layout
from filmstrata.plans.silver import MOVIE_KEY, MOVIE_LINK
from filmstrata.sources.warehouse import Warehouse

_FILE_NAME_COLUMN = "fileName"


def fact_lineage(warehouse: Warehouse, layout: Layout = LAYOUT) -> DataFrame:
    """Return each fact row's three source files and the sources of its rating and votes.

    Reruns the silver deduplication and joins on the raw tables with the file name as the final
    tie-breaker, so identical raw rows are attributed to the file that sorts first.
    """
    raw = bronze.read_raw_tables(warehouse, layout, _FILE_NAME_COLUMN)
    listing_preference = silver.best_listing_preference(
        silver.DETAIL_COLUMNS
    ).then_lowest(_FILE_NAME_COLUMN)
    movies = best_per_key(
        silver.catalog_candidates(raw.titles, _FILE_NAME_COLUMN),
        MOVIE_KEY,
        listing_preference,
    )
    directors = silver.first_directors(raw.credits, _FILE_NAME_COLUMN).selectExpr(
        "id AS catalogId", f"{_FILE_NAME_COLUMN} AS directorFile"
    )
    rating_preference = silver.BEST_RATING.then_lowest(_FILE_NAME_COLUMN)
    ratings = best_per_key(
        silver.ratings_candidates(raw.ratings, _FILE_NAME_COLUMN),
        MOVIE_KEY,
        rating_preference,
    )

    def build_source_sql(ratings_column: str, catalog_column: str) -> str:
        return f"nvl2({ratings_column}, 'ratings', nvl2({catalog_column}, 'catalog', NULL))"

    linked = fallback_join(
        left_enrich(movies, directors, ["catalogId"]), ratings, MOVIE_LINK
    )
    lineage = linked.selectExpr(
        "*",
        f"{build_source_sql('matched_imdbRating', 'imdbScore')} AS ratingFrom",
        f"{build_source_sql('matched_imdbVotes', 'imdbVotes')} AS votesFrom",
    )
    return silver.with_resolved_ratings(lineage).selectExpr(
        *MOVIE_KEY,
        "matched_titleNorm AS matchedTitleNorm",
        "matched_releaseYear AS matchedYear",
        "catalogId",
        "imdbRating",
        "imdbVotes",
        f"{_FILE_NAME_COLUMN} AS titleFile",
        "directorFile",
        f"matched_{_FILE_NAME_COLUMN} AS ratingsFile",
        "ratingFrom",
        "votesFrom",
    )
