"""Operators that clean string columns and filter out invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from filmstrata.functions.names import quoted
from filmstrata.functions.text import (
    NULL_PLACEHOLDERS,
    is_category,
    is_junk,
    trimmed_or_null,
)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Trim every string column and replace empty strings with null."""
    return df.withColumns(
        {name: trimmed_or_null(quoted(name)) for name in text_columns(df)}
    )


def filter_category(df: DataFrame, column: str, category: str) -> DataFrame:
    """Keep the rows where `column` equals `category`, ignoring case."""
    return df.filter(is_category(column, category))


def drop_placeholder_rows(
    df: DataFrame, column: str, placeholders: Sequence[str] = NULL_PLACEHOLDERS
) -> DataFrame:
    """Drop the rows where `column` is null or one of `placeholders`."""
    return df.filter(~is_junk(column, placeholders))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df
