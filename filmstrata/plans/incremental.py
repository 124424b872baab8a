"""Incrementally refresh all tables from newly landed files, recomputing only affected rows.

A ledger tracks the files whose rows have been written to every table. It is written last and all
earlier steps are idempotent, so an interrupted run is safe to retry. Each path is loaded once: a
modified file needs a new path or a full refresh.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, get, lit, unix_micros

from filmstrata.functions.building import complex_literal
from filmstrata.operators.dedup import best_per_key
from filmstrata.operators.joins import (
    LINK_KEY,
    fallback_right_semi_join,
    null_safe_join,
    splittable_join,
)
from filmstrata.operators.ordering import with_global_row_number
from filmstrata.operators.schema import union_by_name
from filmstrata.plans import bronze, maintenance, refresh, silver
from filmstrata.plans.gold import FACT_KEY, GOLD_TABLE, gold_movies
from filmstrata.plans.layout import LAYOUT, FileFamily, Layout, filter_by_family
from filmstrata.plans.silver import (
    CATALOG_TABLE,
    MOVIE_KEY,
    MOVIE_LINK,
    RATINGS_TABLE,
    RawTables,
)
from filmstrata.scratch import materialize, materialize_with_count
from filmstrata.session import run_concurrently
from filmstrata.sources.warehouse import Warehouse

LEDGER_TABLE = "audit.loaded_files"


def refresh_incrementally(
    warehouse: Warehouse,
    files: DataFrame,
    layout: Layout = LAYOUT,
    strict: bool = False,
) -> None:
    """Update the nine tables to match a `refresh.full_refresh` of all (path, content) `files`.

    Only files missing from the ledger are parsed. Rejected files are revalidated, so a family loads
    once all its files have arrived. If no ledger matches the raw tables, everything is rebuilt.
    """
    load_labels = {
        warehouse.label(table) for table in (LEDGER_TABLE, *(f.table for f in layout))
    }
    if len(load_labels) > 1 or not warehouse.exists(LEDGER_TABLE):
        rejections = bronze.load_deliveries(warehouse, files, layout)
        refresh.refresh_models(warehouse, layout, strict)
        load_label = warehouse.label(bronze.REJECTIONS_TABLE)
        warehouse.replace(
            _accepted_files(files, rejections, layout), LEDGER_TABLE, load_label
        )
        return

    [load_label], loaded_paths = load_labels, warehouse.read(LEDGER_TABLE).toDF("path")
    # Materialize the small set of new paths first to avoid shuffling file contents.
    pending = files.join(
        materialize(files.select("path").subtract(loaded_paths)), "path", "semi"
    )
    plan = bronze.plan_ingestion(pending, layout)
    new_files, file_count = materialize_with_count(
        _accepted_files(pending, plan.rejections, layout), count("*")
    )
    warehouse.replace(plan.rejections, bronze.REJECTIONS_TABLE, load_label)
    if not file_count:
        return

    def append_new_rows(family: FileFamily) -> None:
        existing = warehouse.read(family.table).join(new_files, "fileName", "semi")
        interrupted_run_files = materialize(existing.select("fileName").distinct())
        rows = plan.rows[family].join(interrupted_run_files, "fileName", "anti")
        bronze.append_rows(warehouse, rows, family)

    run_concurrently(
        warehouse.spark, [partial(append_new_rows, family) for family in layout]
    )
    raw = bronze.read_raw_tables(warehouse, layout, "fileName")
    batch = raw._make(df.join(new_files, "fileName", "semi") for df in raw)
    if strict:
        silver.validate_numeric_columns(batch)
    _update_models(warehouse, batch, raw.credits)
    warehouse.append(new_files, LEDGER_TABLE, load_label)


def _accepted_files(
    files: DataFrame, rejections: DataFrame, layout: Layout
) -> DataFrame:
    accepted = filter_by_family(files, layout).join(
        rejections, ["family", "delivery"], "anti"
    )
    return accepted.selectExpr("path AS fileName").distinct()


def _update_models(
    warehouse: Warehouse, batch: RawTables, all_credits: DataFrame
) -> None:
    """Upsert the silver and gold rows of movies that the raw `batch` may affect."""
    spark = warehouse.spark
    catalog = warehouse.read(CATALOG_TABLE)
    ratings = warehouse.read(RATINGS_TABLE)
    new_ratings, movies = run_concurrently(
        spark,
        [
            lambda: materialize(silver.ratings_candidates(batch.ratings)),
            lambda: materialize(_affected_movies(catalog, batch, all_credits)),
        ],
    )
    candidates = materialize(
        new_ratings.unionByName(maintenance.filter_by_movie_keys(ratings, new_ratings))
    )
    best_ratings = materialize(best_per_key(candidates, MOVIE_KEY, silver.BEST_RATING))

    # Use the join keys of all candidates: any of them may be a previous or a new match.
    link_keys = materialize(MOVIE_LINK.offered(candidates).select(LINK_KEY).distinct())
    to_relink = splittable_join(
        MOVIE_LINK.sought(catalog), link_keys, [LINK_KEY], "semi"
    ).drop(LINK_KEY)
    affected = materialize(_upsert_movie_rows(to_relink, movies))
    matched_ratings = fallback_right_semi_join(
        affected, _upsert_movie_rows(ratings, best_ratings), MOVIE_LINK
    )
    linked = materialize(silver.silver_movies(affected, matched_ratings))

    # Write the source tables last: a retry needs their old rows to find the superseded links.
    facts = {silver.MOVIES_TABLE: linked, GOLD_TABLE: gold_movies(linked)}
    sources = {CATALOG_TABLE: movies, RATINGS_TABLE: best_ratings}
    for tables, key in ((facts, FACT_KEY), (sources, MOVIE_KEY)):
        run_concurrently(
            spark,
            [partial(warehouse.upsert, tables[name], name, key) for name in tables],
        )


def _affected_movies(
    catalog: DataFrame, batch: RawTables, all_credits: DataFrame
) -> DataFrame:
    """Return cleaned catalog rows for movies with a new listing or a new director credit."""
    listings = materialize(silver.catalog_candidates(batch.titles))
    credited_ids = materialize(
        silver.first_directors(batch.credits).selectExpr("id AS catalogId")
    )
    existing = maintenance.filter_by_movie_keys(catalog, listings), catalog.join(
        credited_ids, "catalogId"
    )
    candidates = union_by_name([listings, *existing]).drop("director")
    best_listings = materialize(
        best_per_key(
            candidates, MOVIE_KEY, silver.best_listing_preference(silver.DETAIL_COLUMNS)
        )
    )
    ids = best_listings.selectExpr("catalogId AS id")
    return silver.with_director(
        best_listings, silver.first_directors(all_credits).join(ids, "id", "semi")
    )


def _upsert_movie_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    return updates.unionByName(
        null_safe_join(target, updates.select(*MOVIE_KEY), MOVIE_KEY, "anti")
    )


def filter_earlier_half(files: DataFrame) -> DataFrame:
    """Return the files whose `modified_at` is at or before the lower median."""
    timestamps = files.selectExpr("unix_micros(modified_at) AS at")
    ranked = with_global_row_number(timestamps, ["at"], "position", recompute=True)
    median = [
        row.at
        for row in ranked.filter(f"position = {(ranked.count() + 1) // 2}").collect()
    ]
    return files.filter(
        unix_micros("modified_at") <= get(complex_literal(median, "array<bigint>"), 0)
    )


def with_fact_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with each movie's `action`: 'inserted', 'updated' or 'unchanged'."""
    keys = dict(zip(MOVIE_KEY, map(expr, FACT_KEY), strict=True))
    combined = before.withColumn("old", lit(True)).unionByName(
        after.withColumn("old", lit(False))
    )
    counts = (
        combined.withColumns(keys)
        .groupBy("titleNorm", *after.columns)
        .agg(expr("count_if(old) AS were"), expr("count_if(NOT old) AS are"))
    )
    action = expr(
        "CASE WHEN sum(were) = 0 THEN 'inserted' WHEN bool_and(were = are) THEN 'unchanged' "
        "ELSE 'updated' END AS action"
    )
    actions = counts.groupBy(*MOVIE_KEY).agg(action)
    joined = null_safe_join(after.withColumns(keys), actions, MOVIE_KEY, "inner")
    return joined.select(*after.columns, "action")
