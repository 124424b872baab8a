"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from filmstrata.operators import joins
from filmstrata.plans import bronze, queries, views
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.plans.layout import LAYOUT
from filmstrata.quality.queries import csv_record_audit
from filmstrata.sources.tables import read_table
from filmstrata.sources.warehouse import ROOT_SETTING
from tests.support import get_physical_plan, sample_dir, settings

# Disable auto-broadcast and lower AQE thresholds so a few thousand rows behave like a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def create_skewed_df(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id)) AS key"
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS value"
    )


def test_fact_table_uses_only_equi_joins_and_one_scan_per_input(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        gold = views.gold_view(spark, sample_dir("sf0.001"))
        gold.collect()
        plan = get_physical_plan(gold)
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow|Broadcast|SinglePartition", plan
    )
    assert plan.count("FileScan") == 3
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_report_prunes_unused_tables_and_columns(spark):
    report = queries.titles_per_year(spark, sample_dir("sf0.001"))
    report.collect()
    scans = re.findall("FileScan.*", get_physical_plan(report))
    assert len(scans) == 2
    assert not re.search("catalog_credits|description|genres|tmdb", "".join(scans))


def test_reports_scan_only_stored_fact_table_when_present(spark, warehouse):
    warehouse.replace(views.gold_view(spark, sample_dir("sf0.001")), GOLD_TABLE)
    names = ("titles_per_year", "top_directors", "certification_counts", "gold_preview")
    with settings(spark, {ROOT_SETTING: warehouse.root}):
        for name in names:
            [scan] = re.findall(
                "FileScan.*",
                get_physical_plan(getattr(queries, name)(spark, "/nowhere")),
            )
            assert warehouse.path(GOLD_TABLE) in scan


def test_csv_audit_rebalances_records_without_python_udfs(spark):
    plan = get_physical_plan(csv_record_audit(spark, sample_dir("sf0.001")))
    assert not re.search("Python|Arrow", plan)
    assert "REBALANCE" in plan
    assert "StringEndsWith(path,.csv)" in plan


def test_ingestion_pushes_down_path_filter_and_uses_one_exchange(spark):
    files = read_table(spark, sample_dir("sf0.001"), "landing_files")
    plan = get_physical_plan(
        bronze.plan_ingestion(files, [LAYOUT.titles]).rows[LAYOUT.titles]
    )
    assert re.search(
        r"landing_files.*PushedFilters.*Contains\(path,catalog/titles.csv\)", plan
    )
    assert len(re.findall(r"\bExchange", plan)) == 1


@pytest.mark.parametrize("join", [joins.splittable_join, joins.null_safe_join])
def test_skew_join_applies_between_aggregations_on_join_key(spark, join):
    skewed_df = create_skewed_df(spark)
    with settings(spark, LARGE_TABLE_CONF):
        enriched = join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
        totals = enriched.groupBy("key").agg({"count": "sum", "value": "max"})
        assert len(totals.collect()) == 20_001
        assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_fallback_join_handles_skew_on_either_side(spark, hot_side):
    skewed_df = create_skewed_df(spark)
    uniform_df = skewed_df.dropDuplicates(["key"])
    sides = (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = joins.fallback_join(*sides, joins.FallbackKey("key", ("value",)))
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)
