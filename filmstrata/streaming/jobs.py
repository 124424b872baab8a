"""Streaming jobs. Each starts its queries and returns them with their target table.

No job uses a watermark: late rows are always processed, so state is retained for every key. Use
the RocksDB state store for large inputs. When restarted on the same warehouse, a job resumes
from its checkpoint.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.dedup import first_per_group, deduplicate_stream
from filmstrata.operators.joins import fallback_right_semi_join
from filmstrata.operators.schema import add_lineage, conform_columns, union_by_name
from filmstrata.plans import maintenance, silver
from filmstrata.plans.gold import FACT_KEY, GOLD_TABLE, gold_movies
from filmstrata.plans.layout import LAYOUT, FileFamily, Layout, filter_by_family
from filmstrata.plans.silver import MOVIE_KEY, MOVIE_LINK
from filmstrata.scratch import staged
from filmstrata.sources import csv_files
from filmstrata.sources.warehouse import Warehouse, compact_files
from filmstrata.streaming.sinks import AppendTable, UpsertTable

_LOAD_STATUSES = ("started", "loaded", "failed")


class StreamingJob(NamedTuple):
    """Active streaming queries and their target table."""

    table: AppendTable | UpsertTable
    streams: Sequence[StreamingQuery]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate, and return the table's rows."""
        try:
            for query in self.streams:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.settle()

    def stop(self) -> None:
        """Stop the queries. An interrupted micro-batch is replayed on restart."""
        for query in self.streams:
            query.stop()


def catalog_file_rejections(warehouse: Warehouse, family: FileFamily) -> AppendTable:
    """Return the table of files rejected by `ingest_catalog_files`: (fileName, clashingHeaders)."""
    name = f"audit.rejected_{family.name}_files"
    columns = ["fileName", "clashingHeaders"]
    return AppendTable(
        warehouse, name, f"{family.table}_arrivals", "rejections", columns
    )


def ingest_catalog_files(
    warehouse: Warehouse,
    files: DataFrame,
    family: FileFamily,
    interval: str | None = None,
) -> StreamingJob:
    """Parse a catalog family's incoming (path, content) rows and append the records to a raw table.

    The table name is the batch table's name plus '_stream'. A stream's schema is fixed, so
    extra columns are stored in the `furtherColumns` map.
    """
    files_with_header = csv_files.with_header(filter_by_family(files, [family]))
    has_collision = csv_files.has_header_collision()
    # Keep each rejected file as one row with a null record, so one query can feed both tables.
    classified_files = csv_files.with_column_indexes(
        files_with_header, family.columns
    ).withColumns(
        {
            "content": when(~has_collision, col("content")).otherwise(""),
            "clashingHeaders": when(
                has_collision, to_json(csv_files.clashing_headers())
            ),
            "part": when(has_collision, "rejections").otherwise("records"),
        }
    )
    parsed_df = csv_files.with_fields(
        compact_files(csv_files.split_into_chunks(classified_files)), keep_empty=True
    )
    filtered_df = parsed_df.filter("record IS NOT NULL OR part = 'rejections'")
    columns = (
        csv_files.field_values(family.columns)
        | {"furtherColumns": csv_files.extra_field_values()}
        | {name: name for name in ("ingestionDate", "source", "fileName")}
    )
    output_df = conform_columns(
        add_lineage(filtered_df, family.source, col("path")),
        columns | {name: name for name in ("clashingHeaders", "part")},
    )
    table_names = f"{family.table}_stream", f"{family.table}_arrivals"
    table = AppendTable(warehouse, *table_names, "records", list(columns))
    query = table.follow(output_df, interval)
    table.publish()
    catalog_file_rejections(warehouse, family).publish()
    return StreamingJob(table, [query])


def track_deliveries(
    warehouse: Warehouse,
    files: DataFrame,
    layout: Layout = LAYOUT,
    interval: str | None = None,
) -> StreamingJob:
    """Track the years received, arrival times and readiness per delivery and ratings family."""
    readiness = (
        filter_by_family(files, layout.ratings)
        .groupBy("delivery", "family")
        .agg(
            size(collect_set("fileYear")).alias("yearsSeen"),
            F.min("modified_at").alias("firstAt"),
            F.max("modified_at").alias("lastAt"),
        )
        .withColumn("ready", col("yearsSeen") == len(layout.merged.years))
        .withColumn("readyAt", expr("if(ready, lastAt, NULL)"))
        .select("delivery", "family", "yearsSeen", "ready", "firstAt", "readyAt")
    )
    table = UpsertTable(warehouse, "audit.delivery_readiness", ["delivery", "family"])
    return StreamingJob(table, [table.follow(readiness, interval)])


def track_load_activity(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingJob:
    """Count distinct load log entries per UTC day, in total and by status."""
    utc_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(logged_at) / 86400))) AS logDate"
    )
    status_counts = [
        expr(f"count_if(status = '{status}') AS {status}") for status in _LOAD_STATUSES
    ]
    entries = deduplicate_stream(log, ["entry_id"])
    daily_counts = entries.groupBy(utc_day).agg(row_count("entries"), *status_counts)
    table = UpsertTable(warehouse, "audit.load_activity", ["logDate"])
    return StreamingJob(table, [table.follow(daily_counts, interval)])


def maintain_ratings(
    warehouse: Warehouse, merged: DataFrame, interval: str | None = None
) -> StreamingJob:
    """Merge incoming ratings into the silver table, keeping the best row per title and year.

    The table itself holds the state, so the job also accounts for rows written by other jobs.
    """
    table = UpsertTable(warehouse, silver.RATINGS_TABLE, MOVIE_KEY)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        best_ratings = silver.silver_ratings(batch_df)
        if not warehouse.exists(silver.RATINGS_TABLE):
            warehouse.replace(best_ratings, silver.RATINGS_TABLE)
            return
        with staged(best_ratings, warehouse.spark) as candidates:
            maintenance.merge_ratings(warehouse, candidates)

    return StreamingJob(table, [table.follow(merged, interval, merge_batch)])


def maintain_facts(
    warehouse: Warehouse,
    titles: DataFrame,
    directors: DataFrame,
    ratings: DataFrame,
    interval: str | None = None,
) -> StreamingJob:
    """Incrementally update the fact table from a stream of raw titles.

    `directors` and `ratings` are the materialized results of `first_directors` and
    `silver_ratings`. The joins are recomputed only for the movies in each micro-batch.
    """
    candidates = silver.catalog_candidates(titles).drop("description")
    best_listings = first_per_group(
        candidates,
        MOVIE_KEY,
        silver.best_listing_preference(silver.FACT_DETAIL_COLUMNS),
    )
    table = UpsertTable(warehouse, GOLD_TABLE, FACT_KEY)

    def upsert_facts(batch_df: DataFrame, batch_id: int) -> None:
        # The joins need adaptive query execution, which is disabled in the stream's own session.
        with staged(batch_df, warehouse.spark) as movies:
            # An outer join would shuffle a full lookup table for every batch, however small.
            # Prefiltering with semi joins lets Spark broadcast a small batch's keys instead.
            catalog_ids = movies.selectExpr("catalogId AS id").distinct()
            movies_with_director = silver.with_director(
                movies, directors.join(catalog_ids, "id", "left_semi")
            )
            enriched_movies = silver.silver_movies(
                movies_with_director,
                fallback_right_semi_join(movies, ratings, MOVIE_LINK),
            )
            table.upsert(gold_movies(enriched_movies), batch_id)

    return StreamingJob(table, [table.follow(best_listings, interval, upsert_facts)])


def count_titles_per_year(
    warehouse: Warehouse, titles: DataFrame, interval: str | None = None
) -> StreamingJob:
    """Count movie listings and distinct titles per release year."""
    listings = silver.catalog_candidates(titles).select(*MOVIE_KEY)
    events = union_by_name(
        [
            listings.withColumn("listing", lit(True)),
            deduplicate_stream(listings, MOVIE_KEY).withColumn("newTitle", lit(True)),
        ]
    )
    yearly_counts = events.groupBy("releaseYear").agg(
        count("listing").alias("listings"), count("newTitle").alias("titleCount")
    )
    table = UpsertTable(warehouse, "reports.listings_per_year", ["releaseYear"])
    return StreamingJob(table, [table.follow(yearly_counts, interval)])


def count_director_titles(
    warehouse: Warehouse, credits: DataFrame, interval: str | None = None
) -> StreamingJob:
    """Count titles per director, adjusting the counts when late credits reassign a title."""
    assignments_table = UpsertTable(warehouse, "silver.counted_directors", ["id"])
    counts_table = UpsertTable(
        warehouse, "reports.director_counts", ["director"], live="titleCount > 0"
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, warehouse.spark) as new_assignments:
            # Write the counts first, while `assignments_table` still has the previous directors.
            # If the job stopped between the two writes, the counts already include this batch.
            if counts_table.last_batch() < batch_id:
                counts_table.upsert(
                    _updated_director_counts(
                        new_assignments, assignments_table, counts_table
                    ),
                    batch_id,
                )
            assignments_table.upsert(new_assignments, batch_id)

    return StreamingJob(
        counts_table,
        [counts_table.follow(silver.first_directors(credits), interval, update_counts)],
    )


def _updated_director_counts(
    new_assignments: DataFrame,
    assignments_table: UpsertTable,
    counts_table: UpsertTable,
) -> DataFrame:
    """Return updated title counts for the directors affected by `new_assignments`."""
    counts = new_assignments.selectExpr("director", "1L AS titleCount")
    if counts_table.last_batch() >= 0:
        old_assignments = assignments_table.read().join(
            new_assignments, "id", "left_semi"
        )
        counts = counts.unionByName(
            old_assignments.selectExpr("director", "-1L AS titleCount")
        )
        affected_directors = counts.select("director").distinct()
        counts = counts.unionByName(
            counts_table.read().join(affected_directors, "director", "left_semi")
        )
    counts_with_director = filter_not_null(counts, "director")
    return counts_with_director.groupBy("director").agg(
        F.sum("titleCount").alias("titleCount")
    )
