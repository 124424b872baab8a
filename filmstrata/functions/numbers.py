"""Numeric parsing expressions. Malformed or overflowing input returns null, even in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    regexp_extract,
    replace,
    rlike,
    rpad,
    rtrim,
    substring,
    substring_index,
    trim,
    try_add,
    try_multiply,
    when,
)

from filmstrata.functions.building import built_once

# Accepted numeric formats. Spark's casts are more permissive ('NaN', '7.5d', control characters)
# and reject values by throwing an exception internally, which is slower than a failed regex match.
_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DIGITS = r"\A\d+\z"
_DURATION = r"\A(?:\d+m?|\d+h(?:\s*\d+m)?)\z"
_COUNT = r"\A\d+(?:\.\d+)?[KkMm]?\z"


def _if_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return when(rlike(text, lit(pattern)), value)


@built_once
def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse a string as an 'int', 'bigint' or finite 'double'. '2019.0' is not a valid integer."""
    number = trim(text).try_cast(data_type)
    if data_type in ("int", "bigint"):
        return _if_matches(text, _INTEGER, number)
    if data_type == "double":
        return _if_matches(text, _DECIMAL, when(F.abs(number) < float("inf"), number))
    raise ValueError(
        f"Cannot parse text as {data_type!r}; use 'int', 'bigint' or 'double'."
    )


@built_once
def parse_digits(text: Column | str) -> Column:
    """Parse an int from a string containing only ASCII digits."""
    return _if_matches(text, _DIGITS, trim(text).try_cast("int"))


@built_once
def parse_duration(text: Column | str) -> Column:
    """Parse a duration such as '95', '95m', '2h' or '1h 35m' into minutes."""
    duration = trim(text)
    before_h = substring_index(duration, "h", 1)
    after_h = substring_index(duration, "h", -1)
    hours = when(duration.contains("h"), before_h.try_cast("int")).otherwise(0)
    minutes = when(after_h == "", 0).otherwise(rtrim(after_h, lit("m")).try_cast("int"))
    return _if_matches(
        duration, _DURATION, try_add(try_multiply(hours, lit(60)), minutes)
    )


@built_once
def parse_count(text: Column | str, exact: bool = False) -> Column:
    """Parse a count such as '123,456', '1200.0', '926K' or '1.2M', truncating any fraction.

    By default the suffix multiplier is applied in floating point, so the result can be one too
    low: '4.1M' returns 4099999. With `exact`, the decimal point is shifted instead, giving 4100000.
    """
    count = replace(trim(text), lit(","))
    number = rtrim(count, lit("KkMm"))
    if exact:
        decimals = rpad(
            regexp_extract(number, r"\.(\d+)", 1),
            _select_by_suffix(count, 0, 3, 6),
            "0",
        )
        scaled = concat(substring_index(number, ".", 1), decimals)
    else:
        product = number.try_cast("double") * _select_by_suffix(
            count, 1, 1_000, 1_000_000
        )
        # Check for overflow explicitly: the cast would clamp exactly 2**63 to the maximum bigint.
        scaled = when(product < float(2**63), product)
    return _if_matches(count, _COUNT, scaled.try_cast("bigint"))


def _select_by_suffix(
    count: Column, default: int, thousands: int, millions: int
) -> Column:
    suffix = substring(count, -1, 1)
    case_expr = when(suffix.isin("K", "k"), thousands).when(
        suffix.isin("M", "m"), millions
    )
    return case_expr.otherwise(default)


def bucket_label(
    value: Column, edges: Sequence[float], labels: Sequence[str], null_label: str
) -> Column:
    """Return the bucket label for `value`. `edges` are ascending, exclusive upper bounds."""
    case_expr = when(isnull(value), null_label)
    for upper_bound, label in zip(edges, labels[:-1], strict=True):
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(labels[-1])
