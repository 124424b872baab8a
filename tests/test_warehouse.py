from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from filmstrata import scratch
from filmstrata.plans import storage
from filmstrata.plans.views import gold_view
from filmstrata.sources.warehouse import (
    SchemaChangeError,
    TableNotFoundError,
    Warehouse,
)
from tests.support import bag, failing, create_df, settings, collect_tuples

TABLE = "silver.things"


def test_tables_are_readable_by_qualified_name_via_api_and_sql(spark, warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.read(TABLE)
    for row_count in (3, 2):
        warehouse.overwrite(spark.range(row_count), TABLE)
        assert warehouse.read(TABLE).count() == row_count
        assert collect_tuples(
            spark.sql(f"SELECT count(*) FROM {warehouse.sql_name(TABLE)}")
        ) == [(row_count,)]
    assert warehouse.tables() == [TABLE]
    assert len(warehouse.folder(TABLE).superseded()) == 1


@pytest.mark.parametrize("changed", ["a int", "a int, b int", "a int, b string, c int"])
def test_schema_change_requires_replace(spark, warehouse, changed):
    warehouse.overwrite(spark.sql("SELECT 1 AS a, 'x' AS b"), TABLE)
    with pytest.raises(SchemaChangeError):
        warehouse.overwrite(create_df(spark, changed, []), TABLE)
    assert collect_tuples(warehouse.read(TABLE)) == [(1, "x")]
    replacement_df = create_df(spark, changed, [])
    assert warehouse.replace(replacement_df, TABLE).dtypes == replacement_df.dtypes
    assert spark.table(warehouse.sql_name(TABLE)).dtypes == replacement_df.dtypes


def test_overwrite_ignores_nullability_and_column_order(spark, warehouse):
    warehouse.overwrite(spark.sql("SELECT 1 AS a, 'x' AS b"), TABLE)
    stored = warehouse.overwrite(
        create_df(spark, "b string, a int", [("y", None)]), TABLE
    )
    assert collect_tuples(stored) == [(None, "y")]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    stored = warehouse.overwrite(spark.range(3), TABLE)
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.overwrite(failing(spark.range(9)), TABLE)
    assert (
        Warehouse(spark, warehouse.root, prefix="after_failure_").read(TABLE).count()
        == 3
    )
    assert warehouse.overwrite(stored.filter("id > 0"), TABLE).count() == 2


def test_warehouses_with_same_table_names_read_their_own_data(spark, tmp_path):
    warehouses = {
        row_count: Warehouse(spark, str(tmp_path / str(row_count)), "twin_")
        for row_count in (1, 2)
    }
    for row_count, warehouse in warehouses.items():
        warehouse.overwrite(spark.range(row_count), TABLE)
    assert all(
        warehouse.read(TABLE).count() == row_count
        for row_count, warehouse in warehouses.items()
    )


def test_supports_orc_format_and_special_characters_in_path(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's 100% é"), "orc_", file_format="orc"
    )
    for row_count in (1, 2):
        stored = warehouse.overwrite(spark.range(row_count), TABLE)
        assert stored.count() == row_count
    assert all(path.endswith(".orc") for path in stored.inputFiles())


def test_replace_preserves_managed_table_with_same_name(spark, warehouse):
    warehouse.create_layer("silver")
    spark.range(2).write.saveAsTable(warehouse.sql_name(TABLE))
    with pytest.raises(ValueError, match="another table"):
        warehouse.replace(spark.sql("SELECT 'x' AS other"), TABLE)
    assert spark.table(warehouse.sql_name(TABLE)).count() == 2


def test_compaction_limits_file_count_and_preserves_rows(spark, warehouse):
    df = spark.range(0, 100, numPartitions=20).selectExpr("id % 7 AS value")
    for max_files in (4, 1):
        compacted = storage.compact_table(warehouse, df, TABLE, max_files)
        assert len(compacted.inputFiles()) == max_files
        assert bag(compacted) == bag(df)
    assert [
        storage.max_file_count(size_bytes) for size_bytes in (0, 2**29, 2**29 + 1)
    ] == [4, 4, 5]


def test_apply_writes_continues_after_rejected_write(spark, warehouse):
    wide_df = spark.range(5).selectExpr("id", "id AS copy")
    writes = [
        storage.Write(spark.range(2)),
        storage.Write(wide_df),
        storage.Write(wide_df, True),
    ]
    outcomes = storage.apply_writes(warehouse, TABLE, writes)
    assert sorted(collect_tuples(outcomes)) == [
        (1, True, 1, 2),
        (2, False, 1, 2),
        (3, True, 2, 5),
    ]


def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, awkward_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        storage.export_movie_list(gold_view(spark, awkward_dir), str(tmp_path / "list"))
    files = sorted((tmp_path / "list").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_intermediate_results_use_configured_scratch_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized = scratch.materialize(spark.range(3))
            with scratch.staged(spark.range(3), spark) as staged:
                staged_file = Path(staged.inputFiles()[0].removeprefix("file://"))
                assert staged_file.exists()
    assert all(str(tmp_path) in path for path in materialized.inputFiles())
    assert not staged_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
