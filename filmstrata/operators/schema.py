"""Schema operators: rename, cast and validate columns, and add lineage metadata."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    create_map,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.names import camel_name, quoted, safe_name
from filmstrata.functions.numbers import parse_number
from filmstrata.functions.text import trimmed_or_null

_EXAMPLES_IN_ERROR = 5


class ColumnCollisionError(ValueError):
    """Two columns would have the same name after renaming."""


class MissingColumnError(ValueError):
    """A required column is missing."""


class NumericCastError(ValueError):
    """A strict cast found a value that cannot be parsed as the target numeric type."""


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename all columns to safe identifiers."""
    return _rename_all(df, safe_name)


def camel_case_names(df: DataFrame) -> DataFrame:
    """Rename all columns to lowerCamelCase."""
    return _rename_all(df, camel_name)


def _rename_all(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    original_names: dict[str, str] = {}
    for column in df.columns:
        name = rename(column).lower()
        if name in original_names:
            raise ColumnCollisionError(
                f"{original_names[name]!r} and {column!r} both become {rename(column)!r}."
            )
        original_names[name] = column
    return df.toDF(*map(rename, df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df`, or raise if any column in `names` is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(f"Required columns are absent: {', '.join(missing)}.")
    return df


def optional_column(
    df: DataFrame, column: str, transform: Callable[[str], Column], data_type: str
) -> Column:
    """Return `transform(column)` if `df` has that column, otherwise a null of `data_type`.

    `data_type` should match the transform's result type.
    """
    return transform(column) if column in df.columns else lit(None).cast(data_type)


def conform_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select `columns` in order, given as a mapping of output name to column or expression."""
    return df.select(*columns.values()).toDF(*columns)


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to the numeric `types`; invalid values become null.

    With `strict`, all rows are validated eagerly, so an invalid value raises before any write.
    """
    if strict and (examples := cast_failures(df, types).take(_EXAMPLES_IN_ERROR)):
        details = ", ".join(f"{row.badValue!r} in {row.columnName}" for row in examples)
        raise NumericCastError(
            f"Some values are not numbers of their column's type: {details}."
        )
    return df.withColumns(
        {name: parse_number(quoted(name), dtype) for name, dtype in types.items()}
    )


def cast_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count non-blank values that `cast_columns` sets to null: (columnName, badValue, rowCount)."""
    invalid = {
        name: when(
            isnull(parse_number(quoted(name), dtype)), trimmed_or_null(quoted(name))
        )
        for name, dtype in types.items()
    }
    by_column = create_map(
        *(expr for name in invalid for expr in (lit(name), invalid[name]))
    )
    return (
        df.select(explode(by_column).alias("columnName", "badValue"))
        .filter(isnotnull("badValue"))
        .groupBy("columnName", "badValue")
        .agg(row_count("rowCount"))
    )


def add_lineage(
    df: DataFrame, source: str, file_name: Column, timestamp: datetime | None = None
) -> DataFrame:
    """Add lineage columns for the ingestion timestamp, source and file name."""
    loaded_at = current_timestamp() if timestamp is None else lit(timestamp)
    return df.withColumns(
        {"ingestionDate": loaded_at, "source": lit(source), "fileName": file_name}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's key in `dfs`."""
    return union_by_name(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )
