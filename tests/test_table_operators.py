import random
import statistics
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import desc, lit, spark_partition_id

from filmstrata import scratch
from filmstrata.operators import cleaning, counts, dedup, joins, ordering, schema
from tests import support
from tests.support import bag, create_df, collect_tuples

LINK_ROWS = strategies.lists(
    strategies.tuples(
        strategies.sampled_from([None, "", "a", "b"]),
        strategies.sampled_from([None, "a", "x"]),
        strategies.sampled_from([None, 1, 2]),
    ),
    min_size=15,
)


def test_blank_to_null_only_affects_string_columns(spark):
    df = create_df(spark, "`a.b` string, n int", [(" a ", 1), ("  ", 2)])
    cleaned = cleaning.blank_to_null(df)
    assert (
        collect_tuples(cleaned)
        == collect_tuples(cleaning.blank_to_null(cleaned))
        == [("a", 1), (None, 2)]
    )


def test_camel_case_names_raises_on_column_collision(spark):
    with pytest.raises(schema.ColumnCollisionError, match="'file_year' and 'FileYear'"):
        schema.camel_case_names(create_df(spark, "file_year int, FileYear int", []))


def test_strict_cast_rejects_invalid_values_but_allows_blanks(spark):
    years_df = create_df(
        spark, "year string", [("2019",), (" ",), (None,), ("2019.0",)]
    )
    column_types = {"year": "int"}
    assert collect_tuples(schema.cast_columns(years_df, column_types)) == [
        (2019,),
        (None,),
        (None,),
        (None,),
    ]
    assert (
        schema.cast_columns(years_df.limit(3), column_types, strict=True).count() == 3
    )
    with pytest.raises(schema.NumericCastError, match="'2019.0' in year"):
        schema.cast_columns(years_df, column_types, strict=True)


def test_add_lineage_accepts_fixed_timestamp(spark):
    ingested_at = datetime(2026, 1, 2, 3, tzinfo=UTC)
    row = schema.add_lineage(spark.range(1), "feed", lit("a.csv"), ingested_at).first()
    assert (row.ingestionDate.astimezone(UTC), row.source, row.fileName) == (
        ingested_at,
        "feed",
        "a.csv",
    )


@pytest.mark.parametrize("keep_best", [dedup.best_per_key, dedup.first_per_group])
def test_deduplication_is_independent_of_row_order(spark, keep_best):
    candidates = [
        (7.0, 5, "a"),
        (7.0, 9, "c"),
        (7.0, 9, "b"),
        (7.0, 9, None),
        (7.0, None, "a"),
    ]
    rows = [
        (key, *row) for key in ("k", None) for row in [*candidates, (None, 999, "a")]
    ]
    preference = dedup.Preference(highest=("score", "votes"), lowest=("id",))
    for input_rows in (rows, rows[::-1]):
        df = create_df(
            spark, "key string, score double, votes int, id string", input_rows
        )
        deduplicated = keep_best(df, ["key"], preference)
        assert bag(deduplicated) == Counter([("k", 7.0, 9, "b"), (None, 7.0, 9, "b")])


@settings(max_examples=5)
@given(left_rows=LINK_ROWS, right_rows=LINK_ROWS)
def test_fallback_join_matches_or_condition_join(spark, left_rows, right_rows):
    left, right = (
        create_df(spark, "id string, t string, y int", r)
        for r in (left_rows, right_rows)
    )
    fallback_condition = left.id.isNull() & (left.t == right.t) & (left.y == right.y)
    expected = left.join(right, (left.id == right.id) | fallback_condition, "left")
    join_key = joins.FallbackKey("id", ("t", "y"))
    assert bag(joins.fallback_join(left, right, join_key)) == bag(expected)


def test_only_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, "key int", [(1,), (None,)])
    right = create_df(spark, "key int, value string", [(1, "one"), (None, "none")])
    assert dict(collect_tuples(joins.left_enrich(left, right, ["key"]))) == {
        1: "one",
        None: None,
    }
    assert dict(
        collect_tuples(joins.null_safe_join(left, right, ["key"], "left"))
    ) == dict(collect_tuples(right))


def test_splittable_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        joins.splittable_join(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), ["key"]
        )


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    values = [None, None, *[7] * 200, *range(100)]
    df = create_df(spark, "value int", [(value,) for value in values])
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered = ordering.with_global_row_number(df, [desc("value")], "position")
    assert collect_tuples(numbered) == list(
        enumerate([*sorted(values[2:])[::-1], None, None], start=1)
    )
    assert len(bag(numbered.filter("value = 7").select(spark_partition_id()))) > 1


@pytest.mark.parametrize("recompute", [False, True])
def test_global_row_number_distributes_ties_and_leaves_no_staging_files(
    spark, recompute
):
    def list_scratch_files():
        return set(
            Path(scratch.shared_folder(spark).removeprefix("file:")).rglob("*.parquet")
        )

    files_before = list_scratch_files()
    df = spark.range(0, 400, 1, 4).selectExpr("id", "7 AS value")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered = ordering.with_global_row_number(df, ["value"], "position", recompute)
    positions, ids, _ = zip(*collect_tuples(numbered))
    assert (list(positions), sorted(ids)) == (list(range(1, 401)), list(range(400)))
    assert len(bag(numbered.select(spark_partition_id()))) > 1
    assert list_scratch_files() == files_before


def test_medians_are_exact_for_large_and_small_groups(spark):
    rng = random.Random(1)
    sizes = {"large": 120_000, "odd": 1001, None: 2, "one": 1}
    groups = {
        key: [rng.expovariate(1) for _ in range(size)] for key, size in sizes.items()
    }
    groups |= {"tied": [1.0, 2.0, 2.0, 2.0], "split": [1.0, 1.0, 4.0, 4.0]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, value double", [*rows, ("none", None)])
    expected = {key: statistics.median(values) for key, values in groups.items()} | {
        "none": None
    }
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        medians = ordering.exact_medians(df, ["key"], "value").orderBy("key").collect()
    assert {row.key: row.median for row in medians} == expected
    assert [row.rowsUpTo for row in medians] == list(
        accumulate(row.rows for row in medians)
    )


def test_heavy_hitters_are_found_in_long_tail_distribution(spark):
    values = [
        *["just"] * 100,
        *["nearly"] * 99,
        *["hot"] * 3000,
        *map(str, range(6801)),
        None,
    ]
    random.Random(1).shuffle(values)
    df = create_df(spark, "key string", [(value,) for value in values])
    heavy_hitters = counts.heavy_hitters(df, "key", 0.01)
    assert sorted(collect_tuples(heavy_hitters)) == [
        ("hot", 10_000, 3000),
        ("just", 10_000, 100),
    ]
