"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from filmstrata import crosscheck
from filmstrata.plans import maintenance, silver
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.plans.layout import LAYOUT
from filmstrata.plans.views import raw_view
from filmstrata.scratch import materialize
from filmstrata.sources import warehouse as storage
from filmstrata.sources.tables import stream_table
from filmstrata.streaming import jobs
from filmstrata.streaming.sinks import UpsertTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_matches_sql,
    bag,
    create_df,
    create_input_df,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def as_if_tables_were_large(monkeypatch):
    """Raise the compaction threshold so no batch is large enough to be compacted immediately."""
    monkeypatch.setattr(storage, "FOLD_SHARE", 1000)


def read_and_verify_table(warehouse, table):
    """Return the table's rows, asserting that a new Warehouse instance and Spark SQL agree."""
    rows = bag(storage.Warehouse(warehouse.spark, warehouse.root).read(table))
    assert bag(warehouse.spark.table(warehouse.sql_name(table))) == rows
    return rows


def ingest_titles(warehouse, files):
    return jobs.ingest_catalog_files(warehouse, files, LAYOUT.titles)


def run_in_batches(spark, warehouse, input_dir, source_table, start_job, target_table):
    """Return the job's result after three micro-batches (the last with one row) and one restart."""
    *rows, last_row = generate_edge_case_tables()[source_table]
    for batches in ([rows[::2]], [rows[1::2], [last_row]]):
        for batch in batches:
            add_input_file(input_dir, source_table, batch)
        job = start_job(
            warehouse,
            stream_table(spark, str(input_dir), source_table, max_bytes_per_batch=1),
        )
        [stream] = job.streams
        stream.awaitTermination()
    assert stream.lastProgress.batchId == 2
    visible_rows = target_table and read_and_verify_table(warehouse, target_table)
    result = job.result()
    assert not target_table or visible_rows == bag(result) == read_and_verify_table(
        warehouse, target_table
    )
    return result


# Cross-check SQL statement name -> (source table, job function, upsert target table).
JOBS = {
    "bronze_titles": ("landing_files", ingest_titles, None),
    "stream_delivery_readiness": (
        "landing_files",
        jobs.track_deliveries,
        "audit.delivery_readiness",
    ),
    "stream_load_activity": (
        "load_log",
        jobs.track_load_activity,
        "audit.load_activity",
    ),
    "silver_ratings": ("ratings_merged", jobs.maintain_ratings, silver.RATINGS_TABLE),
    "stream_titles_per_year": (
        "catalog_titles",
        jobs.count_titles_per_year,
        "reports.listings_per_year",
    ),
    "stream_director_counts": (
        "catalog_credits",
        jobs.count_director_titles,
        "reports.director_counts",
    ),
}


@pytest.mark.parametrize("statement", JOBS)
def test_streaming_job_matches_batch_result(
    spark, warehouse, tmp_path, awkward_dir, statement
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = run_in_batches(spark, warehouse, tmp_path, *JOBS[statement])
    actual_df = result.drop("furtherColumns", "ingestionDate")
    assert_matches_sql(actual_df, awkward_dir, crosscheck.statement(statement))


def test_streaming_fact_table_matches_batch_result(
    spark, warehouse, tmp_path, awkward_dir
):
    raw = raw_view(spark, awkward_dir)
    directors = materialize(silver.first_directors(raw.credits))
    ratings = materialize(silver.silver_ratings(raw.ratings))

    def start_job(warehouse, titles):
        return jobs.maintain_facts(warehouse, titles, directors, ratings)

    result = run_in_batches(
        spark, warehouse, tmp_path, "catalog_titles", start_job, GOLD_TABLE
    )
    assert_matches_sql(result, awkward_dir, crosscheck.statement("gold_movies"))


def test_ingestion_keeps_extra_columns_and_rejects_duplicate_headers(
    spark, warehouse, tmp_path
):
    rows = [
        {"path": "a/catalog/titles.csv", "content": "Fee ($),ID\n5,tm1\n"},
        {"path": "b/catalog/titles.csv", "content": "id,ID\ntm2,tm2\n"},
    ]
    add_input_file(tmp_path, "landing_files", rows)
    job = ingest_titles(warehouse, stream_table(spark, str(tmp_path), "landing_files"))
    result = job.result()

    assert [stream.lastProgress.numInputRows for stream in job.streams] == [len(rows)]
    assert (
        spark.table(warehouse.sql_name("bronze.catalog_titles_raw_stream")).count() == 1
    )
    actual_df = result.selectExpr("id", "furtherColumns", "ingestionDate IS NOT NULL")
    assert collect_tuples(actual_df) == [("tm1", {"Fee_": "5"}, True)]
    rejections = jobs.catalog_file_rejections(warehouse, LAYOUT.titles).read()
    assert collect_tuples(rejections) == [("b/catalog/titles.csv", '["id","ID"]')]


@pytest.mark.parametrize("stop_after", [1, 2])
def test_replayed_batch_is_counted_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, stop_after
):
    def add_credits(*credits):
        rows = (
            {"id": id_, "person_id": person_id, "name": f"P{person_id}"}
            for id_, person_id in credits
        )
        add_input_file(
            tmp_path, "catalog_credits", (row | {"role": "DIRECTOR"} for row in rows)
        )

    def run_job():
        credits = stream_table(spark, str(tmp_path), "catalog_credits")
        return dict(
            collect_tuples(jobs.count_director_titles(warehouse, credits).result())
        )

    add_credits(("a", "5"), ("b", "5"), ("c", "7"))
    assert run_job() == {"P5": 2, "P7": 1}

    original_upsert = UpsertTable.upsert
    completed_upserts = []

    def upsert_then_fail(table, rows, batch_id):
        completed_upserts.append(original_upsert(table, rows, batch_id))
        if len(completed_upserts) == stop_after:
            raise RuntimeError("made-up failure")

    add_credits(("a", "1"), ("c", "1"), ("b", "9"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_job()
    assert run_job() == {"P1": 2, "P5": 1}


def test_batch_upsert_between_stream_runs_loses_no_rows(spark, warehouse, tmp_path):
    def make_rating_rows(**ratings):
        return [
            {"title": title, "rating": r, "file_year": 2020}
            for title, r in ratings.items()
        ]

    def run_job(rows):
        add_input_file(tmp_path, "ratings_merged", rows)
        job = jobs.maintain_ratings(
            warehouse, stream_table(spark, str(tmp_path), "ratings_merged")
        )
        job.streams[0].awaitTermination()

    run_job(make_rating_rows(A="1", B="1"))
    run_job(make_rating_rows(C="2"))
    maintenance.upsert_ratings(
        warehouse,
        create_input_df(spark, "ratings_merged", make_rating_rows(A="9", D="3")),
    )
    run_job(make_rating_rows(A="5", B="5"))
    ratings_by_title = {
        row[0]: row[4] for row in read_and_verify_table(warehouse, silver.RATINGS_TABLE)
    }
    assert ratings_by_title == {"A": 9, "B": 5, "C": 2, "D": 3}


def test_small_batches_are_visible_immediately_and_compacted_later(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_CHANGE_SETS", 3)
    name = "silver.things"
    table = UpsertTable(warehouse, name, ["key"], live="value > 0")
    batches = [
        [("a", 1), ("a", 1), ("b", 1), (None, 1), ("c", 1)],
        [("a", 2), (None, 2), ("d", 2)],
        [("a", 3), ("a", 3), ("c", 0)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_df(spark, "key string, value int", rows), batch_id)
    expected = Counter([("a", 3), ("a", 3), ("b", 1), (None, 2), ("d", 2)])
    assert read_and_verify_table(warehouse, name) == expected
    assert len(warehouse.folder(name).versions()) == 1

    table.upsert(create_df(spark, "key string, value int", batches[2]), 2)
    assert read_and_verify_table(warehouse, name) == expected
    assert len(warehouse.folder(name).versions()) == 2
    assert table.last_batch() == 2
