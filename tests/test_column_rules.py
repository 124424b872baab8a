import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from filmstrata.functions import dates, names, numbers, text
from filmstrata.functions.aggregates import rounded_mean
from filmstrata.plans import gold, silver
from tests import support
from tests.support import create_df, collect_tuples

SAFE_NAMES = {
    "Movie Link": "Movie_Link",
    "gross ($)": "gross_",
    "2nd unit": "c_2nd_unit",
    "méta": "m_ta",
    "a\tb": "ab",
    "\xa0a__b\n": "a_b",
    " ": "col_unnamed",
    "🎬": "_",
}
CAMEL_NAMES = {
    "release_year": "releaseYear",
    "Movie_Link": "movieLink",
    "ID": "id",
    "fileYear": "fileYear",
    "TVRating": "tVRating",
    "gross_USA": "grossUsa",
    "c_2nd_unit": "c2ndUnit",
    "_c0": "c0",
    "_": "_",
}


def unreadable(*invalid_values):
    return dict.fromkeys([None, "", *invalid_values])


RULES = {
    "safe name": (names.safe_name_of, SAFE_NAMES),
    "camel name": (names.camel_name_of, CAMEL_NAMES),
    "trim": (
        text.trimmed_or_null,
        {" a ": "a", "\t": "\t", "\xa0": "\xa0"} | unreadable("  "),
    ),
    "list number": (
        text.strip_rank_prefix,
        {"7. Ferry ": "Ferry", "1984": "1984", "2.0": "0", "5. 2.0": "2.0", "12.": ""}
        | {"٣. A": "٣. A"},
    ),
    "junk": (
        text.is_junk,
        {None: True, " ": True, " [] ": True, "[ ]": False, "\t": False},
    ),
    "match key": (
        text.match_key,
        {"FILM: One": "film: one", "İI": "i\u0307i", "ΟΔΟΣ": "οδος"},
    ),
    "bare letters": (text.bare_letters, {"é, è-é!": "eee", "ア 2": "ア2", "🎬": ""}),
    "words": (text.words, {"Don't STOP, 2é": ["don", "t", "stop", "2é"], None: []}),
    "list": (
        text.list_items,
        {
            "['a', 'b', 'a']": ["a", "b"],
            "['', 'a', 'b": ["a"],
            "a": [],
            "[]": [],
            None: [],
        },
    ),
    "certification": (
        silver.certification,
        {
            "PG13": "PG-13",
            "pg_13": "PG-13",
            "tv ma": "TV-MA",
            "nc\v17": "NC-17",
            "TVPG": "TVPG",
        }
        | {"Not Rated": "NOTRATED", "\t": "NR", None: "NR"},
    ),
    "ratings id": (
        silver.ratings_id,
        {
            "https://example.org/tt0012/?x=tt9": "tt0012",
            "https://example.org/TT1": "",
            None: None,
        },
    ),
    "int": (
        lambda value: numbers.parse_number(value, "int"),
        {"2019": 2019, "\t+007\n": 7, "-2147483648": -(2**31)}
        | unreadable("2019.0", "2147483648", "1e3", "\x012", "٣"),
    ),
    "double": (
        lambda value: numbers.parse_number(value, "double"),
        {"7": 7.0, ".6": 0.6, "\v6e-01\n": 0.6, "-7.": -7.0, "1e-999": 0.0}
        | unreadable("N/A", "NaN", "inf", "1e999", "7,1", "7.5d", "0x1p3", "."),
    ),
    "digits": (
        numbers.parse_digits,
        {"095": 95} | unreadable("95m", "95.0", "-5", "5\n", "9" * 11),
    ),
    "duration": (
        numbers.parse_duration,
        {"95": 95, " 95m ": 95, "1h 40m": 100, "1h40m": 100, "1h\n75m": 135, "2h": 120}
        | {"35791394h 7m": 2**31 - 1}
        | unreadable(
            "1H", "1.5h", "95 min", "1h 40", "-5", "h", "2h\n", "35791394h 8m", "9" * 11
        ),
    ),
    "count": (
        numbers.parse_count,
        {
            "123,456": 123456,
            "1200.0": 1200,
            "926K": 926000,
            "1.5k": 1500,
            "1.2m": 1200000,
        }
        | {"12.9": 12, "1,2": 12, "4.1M": 4099999}
        | unreadable("1B", ".5K", "1 K", "-3", "5\n", "1e3", str(2**63 - 1), "9" * 400),
    ),
    "exact count": (
        lambda value: numbers.parse_count(value, exact=True),
        {"4.1M": 4100000, "12.9": 12, "1.23456K": 1234, str(2**63 - 1): 2**63 - 1}
        | {"0" * 50 + "1." + "9" * 50 + "K": 1999}
        | unreadable(str(2**63), "1B"),
    ),
    "written year": (
        dates.written_year,
        {"July 16, 2010": 2010, " july 6, 2010 ": 2010, "FEBRUARY 29, 2000": 2000}
        | {"October 10, 1582": 1582}
        | unreadable("Jul 16, 2010", "July 2010", "2010-07-16")
        | unreadable("February 29, 1900", "May 1, 20100"),
    ),
}


def apply_rule(spark, rule, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", rule(col("value")))))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("name", RULES)
def test_rule_returns_expected_values(spark, name, ansi):
    rule, expected = RULES[name]
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_rule(spark, rule, expected) == expected


def test_normalizes_column_names():
    assert {name: names.safe_name(name) for name in SAFE_NAMES} == SAFE_NAMES
    assert {name: names.camel_name(name) for name in CAMEL_NAMES} == CAMEL_NAMES
    assert names.camel_name(" Movie  link ") == "movieLink"


@settings(max_examples=10)
@given(
    headers=strategies.sets(
        strategies.text("aB1_ -é\t\n\x1c ", max_size=6), min_size=30
    )
)
def test_name_normalization_matches_between_python_and_spark(spark, headers):
    safe_names = apply_rule(spark, names.safe_name_of, headers)
    assert safe_names == {header: names.safe_name(header) for header in headers}
    assert all(names.safe_name(name) == name for name in safe_names.values())
    camel_names = apply_rule(spark, names.camel_name_of, safe_names.values())
    assert camel_names == {name: names.camel_name(name) for name in safe_names.values()}


def test_parsed_date_takes_precedence_over_year_column(spark):
    expected = {"July 16, 2010": 2010, "July 2010": 1999, None: 1999}
    actual = apply_rule(
        spark, lambda date: dates.year_with_fallback(date, lit(1999)), expected
    )
    assert actual == expected


def test_decades_truncate_toward_zero(spark):
    expected = {1999: 1990, 2000: 2000, -15: -10, -(2**31): -2147483640, None: None}
    assert apply_rule(spark, dates.decade, expected, "int") == expected


def test_runtime_buckets(spark):
    expected = {None: "Unknown", 0: "Under 1h", 59: "Under 1h", 60: "60–89 min"}
    expected |= {89: "60–89 min", 90: "90–119 min", 120: "120+ min"}
    movies_df = create_df(
        spark, "runtimeMinutes int, releaseYear int", [(key, 0) for key in expected]
    )
    buckets_df = gold.gold_movies(movies_df).select("runtimeMinutes", "runtimeBucket")
    assert dict(collect_tuples(buckets_df)) == expected


def test_means_are_exact_on_rounding_boundaries(spark):
    groups = {1.01: [1.005], -1.01: [-1.005], 7.5: [7.0, 8.0, None], None: [None]}
    groups |= {0.28: [0.1, 0.2, 0.1, 0.7], 2e20: [1e20, 3e20]}
    rows = [(mean, value) for mean, values in groups.items() for value in values]
    df = create_df(spark, "mean double, value double", rows)
    means_df = df.groupBy("mean").agg(rounded_mean(col("value")))
    assert dict(collect_tuples(means_df)) == {mean: mean for mean in groups}


def test_parse_number_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        numbers.parse_number("value", "date")
