"""Column name normalization, for both schema field names and names stored as data."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    lower,
    regexp_replace,
    rlike,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Matches any Unicode whitespace character.
_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Regex substitutions that sanitize a name. The patterns behave the same in Python and Java.
_SAFE_NAME_RULES = (
    (rf"^{_SPACE}+|{_SPACE}+$|[\t\n\r]", ""),
    (r"[^A-Za-z0-9]+", "_"),
    (r"^(?=[0-9])", "c_"),
    (r"^$", "col_unnamed"),
)


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def safe_name(name: str) -> str:
    """Sanitize a header into a catalog-safe identifier: '2nd unit' becomes 'c_2nd_unit'."""
    for pattern, replacement in _SAFE_NAME_RULES:
        name = re.sub(pattern, replacement, name)
    return name


def safe_name_of(name: Column | str) -> Column:
    """Apply the `safe_name` rules to a column of names."""
    for pattern, replacement in _SAFE_NAME_RULES:
        name = regexp_replace(name, pattern, replacement)
    return name


def camel_name(name: str) -> str:
    """Convert a name to lowerCamelCase: 'Movie_Link' becomes 'movieLink' and 'ID' becomes 'id'.

    A single mixed-case word keeps its inner capitals, so 'fileYear' is unchanged.
    """
    name = name.strip()
    words = re.findall(r"[^_ ]+", name)
    if words and (words != [name] or name.isupper()):
        name = "".join(word.capitalize() for word in words)
    return name[:1].lower() + name[1:]


def camel_name_of(safe: Column | str) -> Column:
    """Apply the `camel_name` rules to a column of sanitized names."""
    one, two = lit(1), lit(2)
    words = transform(
        split(safe, "_"),
        lambda word: concat(upper(left(word, one)), lower(substr(word, two))),
    )
    preserve_case = rlike(safe, lit("^(_|[^_]*[a-z][^_]*)$"))
    joined = when(preserve_case, trim(safe)).otherwise(array_join(words, ""))
    return concat(lower(left(joined, one)), substr(joined, two))
