import io
import zipfile
from pathlib import Path

import pytest

from filmstrata.operators.schema import NumericCastError
from filmstrata.plans import bronze, maintenance, queries, refresh
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.plans.layout import LAYOUT, delivery_layout
from filmstrata.plans.silver import CATALOG_TABLE, MOVIES_TABLE, RATINGS_TABLE
from filmstrata.plans.views import raw_view
from filmstrata.sources.tables import read_table
from filmstrata.sources.warehouse import PREFIX_SETTING, ROOT_SETTING, Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    bag,
    to_csv_text,
    failing,
    create_landing_files_df,
    settings,
    collect_tuples,
    write_files,
)

LANDED_FILES_SQL = """
    WITH catalog_titles AS ${bronze_titles},
    catalog_credits AS ${bronze_credits},
    ratings_merged AS (SELECT *, fileYear AS file_year FROM ${bronze_ratings_merged})
"""


def extract_valid_members(archive_id, content):
    """Yield a landing file row for each valid archive member, using only zipfile."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = [
        name
        for name in archive.namelist()
        if ".." not in name and not name.endswith("/")
    ]
    has_single_root = len({name.split("/")[0] for name in names}) == 1
    for name in set(names) - {archive.testzip()}:
        path = name.split("/", 1)[-1] if has_single_root else name
        yield {"path": f"{archive_id}/{path}", "content": archive.read(name).decode()}


def test_refresh_is_idempotent_and_strict_mode_raises_on_invalid_cast(spark, warehouse):
    titles = "id,title,type,release_year,releaseYear\ntm1,Ferry,MOVIE,TBA,1\n"
    files = create_landing_files_df(spark, {"a/catalog/titles.csv": titles})
    first, second = (bag(refresh.full_refresh(warehouse, files)) for _ in range(2))
    assert first == second
    assert first[GOLD_TABLE, 1] == 1

    version = warehouse.folder(CATALOG_TABLE).latest()
    with pytest.raises(NumericCastError, match="TBA"):
        refresh.refresh_models(warehouse, strict=True)
    assert warehouse.folder(CATALOG_TABLE).latest() == version
    assert warehouse.read(bronze.REJECTIONS_TABLE).count() == 0


def test_resume_keeps_committed_tables_and_rebuilds_incomplete_ones(
    spark, warehouse, awkward_dir
):
    raw = raw_view(spark, awkward_dir)
    refresh.build_models(warehouse, raw._replace(titles=raw.titles.limit(0)))
    refresh.build_models(warehouse, raw, last_stage="sources", resume=True)
    table_folder = Path(warehouse.path(MOVIES_TABLE).removeprefix("file:"))
    uncommitted_folder = table_folder / "v000000002-refresh.2.run.1"
    uncommitted_folder.mkdir()
    (uncommitted_folder / "part-0.parquet").write_text("made up: cut off by a crash")

    reopened = Warehouse(spark, warehouse.root, prefix="reopened_")
    refresh.build_models(reopened, raw._make(map(failing, raw)), resume=True)

    expected_runs = {CATALOG_TABLE: 1, RATINGS_TABLE: 1, MOVIES_TABLE: 2, GOLD_TABLE: 2}
    assert (
        dict(collect_tuples(refresh.model_status(reopened).drop("row_count")))
        == expected_runs
    )
    assert_matches_sql(reopened.read(GOLD_TABLE), awkward_dir, "FROM ${gold_movies}")


def create_single_movie_files_df(spark, title):
    return create_landing_files_df(
        spark, {"a/catalog/titles.csv": f"title,type\n{title},MOVIE"}
    )


def test_resume_rebuilds_when_inputs_were_replaced(spark, warehouse):
    bronze.load_deliveries(warehouse, create_single_movie_files_df(spark, "Old"))
    refresh.build_models(
        warehouse, bronze.read_raw_tables(warehouse), last_stage="sources"
    )
    bronze.load_deliveries(warehouse, create_single_movie_files_df(spark, "New"))
    refresh.refresh_models(warehouse, resume=True)
    assert collect_tuples(warehouse.read(GOLD_TABLE).select("title")) == [("New",)]


def test_resume_detects_incomplete_load(spark, warehouse, monkeypatch):
    bronze.load_deliveries(warehouse, create_single_movie_files_df(spark, "Old"))
    original_replace = warehouse.replace

    def fail_on_credits(rows, table, label):
        if table == LAYOUT.credits.table:
            raise RuntimeError("made-up failure")
        return original_replace(rows, table, label)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse, "replace", fail_on_credits)
        bronze.load_deliveries(warehouse, create_single_movie_files_df(spark, "New"))
    with pytest.raises(bronze.IncompleteLoadError, match="catalog_titles_raw"):
        refresh.refresh_models(warehouse, resume=True)
    bronze.load_deliveries(warehouse, create_single_movie_files_df(spark, "New"))
    assert bronze.find_uncommitted_tables(warehouse) == []


def test_compaction_does_not_modify_raw_tables(spark, warehouse, awkward_dir):
    bronze.load_deliveries(
        warehouse, create_single_movie_files_df(spark, "Any"), [LAYOUT.credits]
    )
    before = warehouse.last_write(LAYOUT.credits.table)
    with settings(spark, {ROOT_SETTING: warehouse.root, PREFIX_SETTING: "compacted_"}):
        assert queries.compact_table(spark, awkward_dir).count() > 0
    assert warehouse.last_write(LAYOUT.credits.table) == before


def test_upsert_is_persisted_atomic_and_idempotent(spark, warehouse, awkward_dir):
    existing_df, updates_df = maintenance.split_newest_folder(
        raw_view(spark, awkward_dir).ratings
    )
    before = bag(refresh.store_ratings(warehouse, existing_df))
    with pytest.raises(Exception, match="made-up failure"):
        maintenance.upsert_ratings(warehouse, failing(updates_df))
    assert bag(warehouse.read(RATINGS_TABLE)) == before

    for expected_actions in ({"inserted", "updated", "unchanged"}, {"unchanged"}):
        merged = maintenance.upsert_ratings(warehouse, updates_df)
        assert {row.action for row in merged.collect()} == expected_actions
    assert_matches_sql(
        warehouse.read(RATINGS_TABLE), awkward_dir, "FROM ${silver_ratings}"
    )


def test_retraction_matches_rebuild_without_retracted_folder(
    spark, warehouse, awkward_dir
):
    ratings_df = raw_view(spark, awkward_dir).ratings
    expected = bag(
        refresh.store_ratings(warehouse, ratings_df.filter("file_year <> 2020"))
    )
    assert bag(refresh.store_ratings(warehouse, ratings_df)) != expected
    maintenance.retract_folder(warehouse, ratings_df, 2020)
    assert bag(warehouse.read(RATINGS_TABLE)) == expected


def test_csv_delivery_produces_expected_fact_table(
    spark, warehouse, tmp_path, awkward_dir
):
    layout = delivery_layout(years=[2010, 2011, 2015, 2020, 2025])
    tables = generate_edge_case_tables()
    for dataset in layout:
        table = tables[f"{dataset.origin}_{dataset.name}"]
        for path, year in dataset.files.items():
            rows = [row for row in table if row.get("file_year") == year]
            records = ([row[name.lower()] for name in dataset.columns] for row in rows)
            write_files(tmp_path, {path: to_csv_text(dataset.columns, *records)})

    bronze.load_folder(warehouse, str(tmp_path), layout)
    refresh.refresh_models(warehouse, layout)
    assert_matches_sql(warehouse.read(GOLD_TABLE), awkward_dir, "FROM ${gold_movies}")
