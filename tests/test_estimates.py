"""Test that approximate and non-deterministic queries stay within their documented bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from filmstrata.analytics import queries as analytics
from filmstrata.plans import queries as plans
from tests.support import bag, run_duckdb_sql, collect_tuples


def test_approx_people_count_is_within_five_percent(spark, data_dir):
    exact = run_duckdb_sql(data_dir, "FROM ${exact_people_per_period}").fetchall()
    estimates = collect_tuples(analytics.approx_people_per_year(spark, data_dir))
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2] for row in estimates} == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact
    }


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    measures = ("imdbRating", "imdbVotes", "runtimeMinutes")
    facts = run_duckdb_sql(
        data_dir, f"SELECT decade, {', '.join(measures)} FROM ${{gold_movies}}"
    )
    groups = defaultdict(list)
    for decade, *values in facts.fetchall():
        for measure, value in zip(measures, values, strict=True):
            if value is not None:
                groups[decade, measure].append(float(value))

    rows = collect_tuples(analytics.approx_gold_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (10, 50, 90, 99)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_keys)
    for decade, measure, percentile, count, estimate in rows:
        values = sorted(groups[decade, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.01 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_gold_preview_returns_100_fact_rows(spark, data_dir):
    preview_rows = bag(plans.gold_preview(spark, data_dir))
    assert preview_rows.total() == 100
    assert preview_rows <= Counter(
        run_duckdb_sql(data_dir, "FROM ${gold_movies}").fetchall()
    )
