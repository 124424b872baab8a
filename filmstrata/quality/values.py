"""Data profiles that show how each cleaning rule transforms raw values.

The profiles aggregate before parsing, so each rule runs once per distinct value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, isnotnull, lit

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.building import complex_literal
from filmstrata.functions.dates import written_year, year_with_fallback
from filmstrata.functions.names import camel_name, quoted
from filmstrata.functions.numbers import parse_count, parse_duration, parse_number
from filmstrata.functions.text import (
    is_junk,
    match_key,
    strip_rank_prefix,
    trimmed_or_null,
)
from filmstrata.operators.cleaning import filter_not_null, text_columns
from filmstrata.operators.schema import (
    camel_case_names,
    cast_columns,
    cast_failures,
    union_by_name,
    union_labelled,
)
from filmstrata.plans import silver


def blank_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, blank, padded and distinct values in each string column of `tables`."""
    cells = union_labelled(
        {name: _unpivot_text_columns(df) for name, df in tables.items()}, "tableName"
    )
    return cells.groupBy("tableName", "columnName").agg(
        expr("count(isCell) AS rowCount"),
        expr("count(isCell) - count(value) AS nullCount"),
        expr("count_if(trim(value) = '') AS blankCount"),
        expr("count_if(trim(value) NOT IN ('', value)) AS paddedCount"),
        count_distinct(trimmed_or_null("value")).alias("distinctCount"),
    )


def _unpivot_text_columns(df: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a placeholder row for each so empty tables still appear."""
    names = text_columns(df)
    cells = df.unpivot([], list(map(quoted, names)), "columnName", "value")
    placeholders = df.sparkSession.tvf.explode(complex_literal(names, "array<string>"))
    return union_by_name(
        [cells.withColumn("isCell", lit(True)), placeholders.toDF("columnName")]
    )


def cast_title_numbers(titles: DataFrame) -> DataFrame:
    """Return each catalog listing's id with its year, scores and popularity cast to numbers."""
    typed_titles = cast_columns(camel_case_names(titles), silver.TITLE_NUMERIC_TYPES)
    return typed_titles.select("id", *silver.TITLE_NUMERIC_TYPES)


def strict_cast_failures(raw: silver.RawTables) -> DataFrame:
    """Count occurrences of each value that would fail a strict refresh, by table and column."""

    def find_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
        raw_names = {camel_name(name): name for name in df.columns}
        cast_types = {
            raw_names[name]: dtype for name, dtype in types.items() if name in raw_names
        }
        return cast_failures(df, cast_types)

    failures_by_table = {
        "catalog_titles": find_failures(raw.titles, silver.TITLE_NUMERIC_TYPES),
        "catalog_credits": find_failures(raw.credits, silver.CREDIT_NUMERIC_TYPES),
        "ratings_merged": find_failures(raw.ratings, silver.RATING_NUMERIC_TYPES),
    }
    return union_labelled(failures_by_table, "tableName")


def _value_counts(column_name: str, *dfs: DataFrame) -> DataFrame:
    """Union single-column DataFrames as `column_name` and return each value's `rowCount`."""
    values = union_by_name(df.toDF(column_name) for df in dfs)
    return values.groupBy(column_name).agg(row_count("rowCount"))


def title_keys(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each raw title in either source to its cleaned title and match key, or flag as junk."""
    counts = _value_counts("rawTitle", titles.select("title"), ratings.select("title"))
    return (
        filter_not_null(counts, "rawTitle")
        .withColumn("cleaned", strip_rank_prefix("rawTitle"))
        .withColumn("junk", is_junk("cleaned"))
        .withColumn("title", expr("if(junk, NULL, cleaned)"))
        .select(
            "rawTitle",
            "title",
            match_key("title").alias("titleNorm"),
            "junk",
            "rowCount",
        )
    )


def certification_codes(titles: DataFrame) -> DataFrame:
    """Map each raw age certification to its standard code."""
    code = silver.certification("rawValue").alias("ageCertification")
    counts = _value_counts("rawValue", titles.select("age_certification"))
    return counts.select("rawValue", code, "rowCount")


def profile_durations(ratings: DataFrame) -> DataFrame:
    """Parse each distinct raw duration into minutes; unrecognized formats become null."""
    minutes = parse_duration("rawValue").alias("runtimeMinutes")
    counts = _value_counts("rawValue", ratings.select("duration"))
    return counts.select("rawValue", minutes, "rowCount")


def profile_votes(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each raw vote count in either source to its silver value and its exact value."""
    return _value_counts(
        "rawValue", titles.select("imdb_votes"), ratings.select("votes")
    ).select(
        "rawValue",
        parse_count("rawValue").alias("votes"),
        parse_count("rawValue", exact=True).alias("exactVotes"),
        "rowCount",
    )


def release_years(ratings: DataFrame) -> DataFrame:
    """Derive the release year for each raw (date, year) pair and flag if it came from the date."""
    pairs = ratings.select("release_date", "year").toDF("rawDate", "rawYear")
    counts = pairs.groupBy("rawDate", "rawYear").agg(row_count("rowCount"))
    return counts.select(
        "rawDate",
        "rawYear",
        year_with_fallback("rawDate", parse_number("rawYear", "int")).alias(
            "releaseYear"
        ),
        isnotnull(written_year("rawDate")).alias("fromDate"),
        "rowCount",
    )
