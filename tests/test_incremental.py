"""Test that incremental loads match a full refresh and that facts trace back to source files."""

import pytest

from filmstrata.plans import incremental, lineage, refresh
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.plans.layout import delivery_layout
from filmstrata.plans.silver import RATINGS_TABLE
from filmstrata.sources import warehouse as storage
from tests.support import bag, create_landing_files_df, collect_tuples

LAYOUT = delivery_layout(years=[2010, 2011])
TABLES = [*(family.table for family in LAYOUT), *refresh.MODEL_TABLES]

TITLES_HEADER = "id,title,type,release_year,imdb_id,imdb_score\n"
RATINGS_HEADER = "Title,year,Rating,Movie Link\n"
INITIAL_FILES = {
    "a/catalog/titles.csv": TITLES_HEADER
    + "t1,Calm,MOVIE,2001,,5\nt2,Relisted,MOVIE,,,5\nt3,Recast,MOVIE,2003,,5\n"
    + "t4,Unlinked,MOVIE,2004,tt4,5\nt5,Linked,MOVIE,2005,,5\n",
    "a/catalog/credits.csv": "person_id,id,name,role\n9,t3,Old,DIRECTOR\n3,t9,Waiting,DIRECTOR\n",
    "a/ratings/2010/merged_movies_data_2010.csv": RATINGS_HEADER + "Other,2004,6,tt4\n",
    "a/ratings/2011/merged_movies_data_2011.csv": "",
    "b/ratings/2010/merged_movies_data_2010.csv": RATINGS_HEADER + "Other,2004,7,tt8\n",
}
INCREMENTAL_FILES = {
    "b/catalog/titles.csv": TITLES_HEADER
    + "t9,RELISTED,MOVIE,,,6\nt6,New,MOVIE\nt1,Calm,MOVIE,2001,,5\n",
    "b/catalog/credits.csv": "person_id,id,name,role,Fee\n1,t3,Young,DIRECTOR,5\n",
    "b/ratings/2011/merged_movies_data_2011.csv": RATINGS_HEADER + "Linked,2005,8,\n",
}


def snapshot_tables(warehouse):
    return {table: bag(warehouse.read(table).drop("ingestionDate")) for table in TABLES}


@pytest.fixture(scope="module")
def rebuilt(spark):
    warehouse = storage.Warehouse.scratch(spark)
    refresh.full_refresh(
        warehouse,
        create_landing_files_df(spark, INITIAL_FILES | INCREMENTAL_FILES),
        LAYOUT,
    )
    return warehouse


def test_incremental_refresh_recovers_from_partial_failure(
    spark, warehouse, rebuilt, monkeypatch
):
    monkeypatch.setattr(storage, "FOLD_SHARE", 1000)
    incremental.refresh_incrementally(
        warehouse, create_landing_files_df(spark, INITIAL_FILES), LAYOUT
    )
    before_df = warehouse.read(GOLD_TABLE)
    files_df = create_landing_files_df(spark, INITIAL_FILES | INCREMENTAL_FILES)
    original_upsert = warehouse.upsert

    def upsert_then_fail(rows, table, keys):
        original_upsert(rows, table, keys)
        if table == RATINGS_TABLE:
            raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse, "upsert", upsert_then_fail)
        incremental.refresh_incrementally(warehouse, files_df, LAYOUT)
    incremental.refresh_incrementally(warehouse, files_df, LAYOUT)

    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt)
    assert all(len(warehouse.folder(table).versions()) == 1 for table in TABLES)
    actions_df = incremental.with_fact_actions(before_df, warehouse.read(GOLD_TABLE))
    assert dict(collect_tuples(actions_df.select("title", "action"))) == {
        **dict.fromkeys(["RELISTED", "Recast", "Unlinked", "Linked"], "updated"),
        "Calm": "unchanged",
        "New": "inserted",
    }

    last_writes = list(map(warehouse.last_write, TABLES))
    incremental.refresh_incrementally(warehouse, files_df, LAYOUT)
    assert list(map(warehouse.last_write, TABLES)) == last_writes


def test_fact_lineage_returns_first_source_file_with_matching_values(rebuilt):
    delivery_exprs = [
        f"left({name}, 1)" for name in ("titleFile", "directorFile", "ratingsFile")
    ]
    lineage_df = lineage.fact_lineage(rebuilt, LAYOUT).selectExpr(
        "titleNorm", *delivery_exprs, "ratingFrom"
    )
    assert sorted(collect_tuples(lineage_df)) == [
        ("calm", "a", None, None, "catalog"),
        ("linked", "a", None, "b", "ratings"),
        ("new", "b", None, None, None),
        ("recast", "a", "b", None, "catalog"),
        ("relisted", "b", "a", None, "catalog"),
        ("unlinked", "a", None, None, "catalog"),
    ]
