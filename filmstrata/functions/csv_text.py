"""Expressions that parse an entire CSV file stored in a single string value.

Spark's CSV reader applies one header to all files by position, which silently swaps values when
column order differs between files. These expressions parse any number of files in one scan, each
with its own header, without leaving the JVM.

CSV dialect: fields are comma-delimited and records end with LF or CRLF. Double-quoted fields may
contain commas, line breaks and doubled quotes. Empty lines and a leading BOM are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    contains,
    flatten,
    format_string,
    length,
    like,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from filmstrata.functions.building import built_once

# Possessive quantifiers avoid backtracking and recursion, regardless of field length.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"

_MAX_SLICE_LENGTH = 2**31 - 2


@built_once
def data_records(content: Column | str) -> Column:
    """Extract the records after the header as an array of raw strings."""
    return F.slice(regexp_extract_all(content, lit(_RECORD), 1), 2, _MAX_SLICE_LENGTH)


@built_once
def record_fields(record: Column | str) -> Column:
    """Split a record into unquoted field values. Empty fields are returned as ''."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_QUOTED}[^,]*+)"), 1)
    has_quotes = contains(record, lit('"'))
    return when(has_quotes, transform(fields, _unquote)).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(like(field, lit('"%"')), unescaped).otherwise(field)


@built_once
def header_fields(content: Column | str) -> Column:
    """Extract the header's column names, or an empty array for an empty file.

    An empty name at position N defaults to '_cN'.
    """
    header = nullif(regexp_extract(content, _RECORD, 1), lit(""))
    # Wrap the header in a single-element array so it is evaluated once rather than per reference.
    fields = flatten(transform(array_compact(array(header)), record_fields))
    return transform(
        fields,
        lambda name, position: coalesce(
            nullif(name, lit("")), format_string("_c%d", position)
        ),
    )
