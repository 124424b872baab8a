"""Upsert, backfill and retract ratings by year folder, and compute the resulting fact changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from filmstrata.functions.dates import written_date
from filmstrata.operators.dedup import best_per_key
from filmstrata.operators.joins import (
    LINK_KEY,
    join_on_link_key,
    left_enrich,
    null_safe_join,
)
from filmstrata.operators.schema import union_by_name
from filmstrata.plans import silver
from filmstrata.plans.silver import BEST_RATING, MOVIE_KEY, MOVIE_LINK, RATINGS_TABLE
from filmstrata.scratch import materialize
from filmstrata.sources.warehouse import Warehouse

# Columns that a fact row takes from its matched ratings row.
_RATING_COLUMNS = ("imdbId", "imdbRating", "imdbVotes")

_CHANGE_FEED_COLUMNS = (
    "catalogId",
    "title",
    "releaseYear",
    "imdbRating",
    "imdbVotes",
    "hasImdbMatch",
)

_ACTION_SQL = """CASE
    WHEN before IS NULL THEN 'inserted' WHEN before = after THEN 'unchanged' ELSE 'updated'
    END AS action"""


def split_newest_folder(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into rows from earlier year folders and rows from the latest one."""
    latest_year = lit(merged.agg(F.max("file_year")).first()[0])
    file_year = col("file_year")
    return merged.filter(file_year < latest_year), merged.filter(
        file_year == latest_year
    )


def upsert_ratings(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a raw batch into the ratings table without rereading earlier raw data.

    An existing row is replaced only by a strictly higher-ranked one, so the upsert is idempotent.
    Returns the merged table with an `action`: 'inserted', 'updated' or 'unchanged'.
    """
    changes = merge_ratings(warehouse, materialize(silver.ratings_candidates(batch)))
    ratings = warehouse.read(RATINGS_TABLE)
    joined = null_safe_join(
        ratings, changes.select(*MOVIE_KEY, "action"), MOVIE_KEY, "left"
    )
    return joined.fillna({"action": "unchanged"})


def merge_ratings(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    """Merge cleaned, materialized `candidates`, keeping the best row per key; return changes."""
    existing = filter_by_movie_keys(warehouse.read(RATINGS_TABLE), candidates)
    outcomes = _best_ratings_before_and_after(existing, candidates).selectExpr(
        "after.*", _ACTION_SQL
    )
    changes = outcomes.filter("action <> 'unchanged'")
    warehouse.upsert(changes.drop("action"), RATINGS_TABLE, MOVIE_KEY)
    return changes


def filter_by_movie_keys(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Semi-join `df` to `movies` on title and year. No shuffle is needed if `movies` is small."""
    return null_safe_join(df, movies.select(*MOVIE_KEY), MOVIE_KEY, "left_semi")


def backfill_ratings(
    merged: DataFrame, listing: DataFrame, details: DataFrame
) -> DataFrame:
    """Backfill rows missing from the merged files and return cleaned ratings with an `action`.

    A listed movie is recovered if its id is missing from its year folder's merged file. It gets
    the earliest parseable release date for that id in the folder's details.
    """
    join_keys = ["id", "file_year"]

    def with_valid_id(df: DataFrame) -> DataFrame:
        return df.withColumn("id", silver.ratings_id("movie_link")).filter("id <> ''")

    combined = union_by_name(
        [
            with_valid_id(merged).selectExpr(*join_keys, "true AS present"),
            with_valid_id(details).select(*join_keys, "release_date"),
        ]
    )
    earliest_date = min_by("release_date", written_date("release_date")).alias(
        "release_date"
    )
    lookup = combined.groupBy(*join_keys).agg(
        bool_or("present").alias("present"), earliest_date
    )
    recovered = left_enrich(with_valid_id(listing), lookup, join_keys).filter(
        "present IS NULL"
    )
    states = _best_ratings_before_and_after(
        *map(silver.ratings_candidates, (merged, recovered))
    )
    return states.selectExpr("after.*", _ACTION_SQL)


def _best_ratings_before_and_after(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each movie's best cleaned ratings row `before` and `after` applying the batch."""
    combined = union_by_name(
        [
            existing.withColumn("inBatch", lit(False)),
            batch.withColumn("inBatch", lit(True)),
        ]
    )
    row = struct(*existing.columns)
    rank = BEST_RATING.then_lowest("inBatch").rank_key()
    return combined.groupBy(*MOVIE_KEY).agg(
        min_by(row, when(~col("inBatch"), rank)).alias("before"),
        min_by(row, rank).alias("after"),
    )


def retract_folder(
    warehouse: Warehouse, merged: DataFrame, file_year: int
) -> DataFrame:
    """Delete one year folder's rows from the ratings table and restore the rows they superseded.

    `merged` holds the raw rows of all folders. Returns one row per movie whose rating came from
    that folder, with `action` 'replaced' and its new values, or 'deleted' and nulls.
    """
    existing = warehouse.read(RATINGS_TABLE)
    is_retracted = col("fileYear") == file_year
    affected_keys = existing.filter(is_retracted).select(*MOVIE_KEY)
    remaining = silver.ratings_candidates(merged).filter(~is_retracted)
    candidates = null_safe_join(remaining, affected_keys, MOVIE_KEY, "left_semi")
    best_ratings = best_per_key(candidates, MOVIE_KEY, BEST_RATING)
    action = expr("if(title IS NULL, 'deleted', 'replaced') AS action")
    changes = materialize(
        null_safe_join(affected_keys, best_ratings, MOVIE_KEY, "left").select(
            *existing.columns, action
        )
    )
    replacements = changes.filter("action = 'replaced'").drop("action")
    warehouse.overwrite(
        existing.filter(~is_retracted).unionByName(replacements), RATINGS_TABLE
    )
    return changes


def fact_changes(
    catalog: DataFrame, existing: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the fact table change feed for adding a raw ratings `batch` to `existing`.

    `delta` is positive for added rows and negative for removed ones. Neither fact table is built:
    the diff is computed on the ratings, and only changed links are joined to the catalog movies.
    """
    states = _best_ratings_before_and_after(
        *map(silver.ratings_candidates, (existing, batch))
    )
    versions = (
        states.selectExpr("stack(2, before, -1, after, 1) AS (rating, delta)")
        .filter(isnotnull("rating"))
        .select("rating.*", "delta")
    )
    match_counts = materialize(
        MOVIE_LINK.offered(versions)
        .groupBy(LINK_KEY, *_RATING_COLUMNS)
        .agg(
            expr("count_if(delta < 0) AS before"), expr("count_if(delta > 0) AS after")
        )
    )
    # As in a left join, an unmatched movie still has one fact row, with nulls on the ratings side.
    unmatched_counts = match_counts.groupBy(LINK_KEY).agg(
        expr("bigint(sum(before) = 0) AS before"),
        expr("bigint(sum(after) = 0) AS after"),
    )
    changed_links = (
        union_by_name([match_counts, unmatched_counts])
        .filter("before <> after")
        .selectExpr(LINK_KEY, *_RATING_COLUMNS, "after - before AS delta")
    )
    facts = silver.with_resolved_ratings(
        join_on_link_key(MOVIE_LINK.sought(catalog), changed_links)
    )
    deltas = facts.groupBy(*_CHANGE_FEED_COLUMNS).agg(
        F.sum("matched_delta").alias("delta")
    )
    return deltas.filter("delta <> 0")
