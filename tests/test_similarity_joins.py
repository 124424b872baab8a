"""Test that the similarity joins exactly match a brute-force comparison of all pairs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import levenshtein

from filmstrata.matching import queries
from filmstrata.matching.links import fuzzy_title_join
from filmstrata.operators import edit_join
from filmstrata.operators.edit_join import edit_distance_join
from filmstrata.operators.set_join import jaccard_pairs
from tests.support import (
    assert_same_rows,
    bag,
    run_duckdb_sql,
    create_df,
    collect_tuples,
)


def create_texts_df(spark, rng, make_text):
    rows = [(rng.choice([1, 1, 2, None]), make_text(), tag) for tag in range(150)]
    return create_df(
        spark, "block int, text string, tag int", [*rows, *rows[:5], (1, None, 0)]
    )


@pytest.mark.parametrize(
    ("template", "longest", "max_edits", "comparisons"),
    [
        ("{}", 7, 2, 1000),
        ("{}", 7, 2, 0),
        ("{}", 5, 1, 2),
        ("{}", 3, 0, 1),
        ("the very long stock phrase of {}, part one", 5, 2, 4),
    ],
)
def test_edit_distance_join(spark, template, longest, max_edits, comparisons):
    rng = random.Random(longest)

    def make_text():
        return template.format("".join(rng.choices("ab🎬", k=rng.randint(0, longest))))

    left = create_texts_df(spark, rng, make_text)
    right = create_texts_df(spark, rng, make_text)
    distance = levenshtein(left.text, right.text)
    matches_df = left.join(right, "block").filter(distance <= max_edits)
    expected = set(
        collect_tuples(
            matches_df.select(left.text, left.tag, right.text, right.tag, distance)
        )
    )
    assert expected
    assert bag(edit_distance_join(left, right, max_edits, comparisons)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("template", "max_edits"), [("{}", 3), ("{0}" + "long " * 60 + "{0}", 2)]
)
def test_tiled_edit_distance_join_emits_each_pair_once(
    spark, monkeypatch, template, max_edits
):
    monkeypatch.setattr(edit_join, "_LETTERS_PER_PART", 8 * (len(template) + 32))
    rng = random.Random(1)

    def make_text():
        return template.format("".join(rng.choices("ab🎬", k=rng.randint(0, 5))))

    left = create_texts_df(spark, rng, make_text)
    right = create_texts_df(spark, rng, make_text)
    distance = levenshtein(left.text, right.text)
    matches_df = left.join(right, "block").filter(distance <= max_edits)
    expected = bag(
        matches_df.select(left.text, left.tag, right.text, right.tag, distance)
    )
    assert expected
    assert (
        bag(edit_distance_join(left, right, max_edits, 1, distinct=False)) == expected
    )


def test_fuzzy_title_join_preserves_columns_without_shuffling_pairs(spark):
    rows = [(f"saga {i:02}", 2000 + i % 2, i) for i in range(60)]
    left = create_df(spark, "title string, year int, own int", rows)
    pairs = fuzzy_title_join(
        left, left.toDF("matchedTitle", "matchedYear", "other"), 2, 1
    )
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("FlatMapGroupsInArrow")[0]
    expected = Counter(
        (left_id, right_id) for left_id in range(60) for right_id in range(60)
    )
    assert bag(pairs.select("own", "other")) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_jaccard_pairs(spark, threshold):
    rng = random.Random(2)
    sets = []
    for size in [2, 4, 5, 5, 8, 9, 10, 20, 45, 3000]:
        base = [0, *rng.sample(range(1, 4 * size), size - 1)]
        sets += [set(base), set(base)]
        for _ in range(8):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            sets.append(
                {*subset, *rng.sample(range(10_000), rng.randint(0, size // 4))}
            )
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    memberships = create_df(
        spark, "id int, member bigint", [*rows, *rows[:99], (1, None), (None, 1)]
    )

    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 4 and len(a & b) >= threshold * len(a | b)
    ]
    assert_same_rows(
        collect_tuples(jaccard_pairs(memberships, threshold, min_size=4)), expected
    )


def bounded_edit_distance(a, b, max_edits):
    """Return the edit distance if it is at most `max_edits`, otherwise a value above that limit."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b))
    return 1 + min(
        bounded_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_fuzzy_title_links(spark, data_dir):
    pairs_sql = """
        SELECT c.titleNorm, c.releaseYear, r.titleNorm, r.releaseYear
        FROM ${linked_pairs} c, ${silver_ratings} r
        WHERE c.matchedTitleNorm IS NULL AND abs(c.releaseYear::BIGINT - r.releaseYear) <= 1
    """
    candidates = defaultdict(list)
    for title, year, other_title, other_year in run_duckdb_sql(
        data_dir, pairs_sql
    ).fetchall():
        if (distance := bounded_edit_distance(title, other_title, 2)) <= 2:
            candidates[title, year].append(
                (distance, abs(year - other_year), other_title, other_year)
            )
    expected = [
        (*key, *min(matches)[2:], min(matches)[0], len(matches))
        for key, matches in candidates.items()
    ]
    assert expected
    assert_same_rows(
        collect_tuples(queries.fuzzy_title_links(spark, data_dir)), expected
    )
