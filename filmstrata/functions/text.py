"""Column expressions for cleaning and parsing titles, codes, identifiers and stringified lists."""

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    collate,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    upper,
)

from filmstrata.functions.building import built_once

# Placeholders that source exports use for missing values.
NULL_PLACEHOLDERS = ("", "[]")

# Patterns for a title's rank prefix, such as '7. ', and for one quoted item in a stringified list.
_LIST_NUMBER = r"\A\s*\d+\.\s*"
_LIST_ITEM = "'([^']*)'"

# The Latin, Greek and Cyrillic blocks of Unicode, with their extensions.
_ALPHABET_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


@built_once
def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


@built_once
def strip_rank_prefix(text: Column | str) -> Column:
    """Remove one rank prefix, then trim spaces: '7. Ferry' becomes 'Ferry'."""
    return trim(regexp_replace(text, _LIST_NUMBER, ""))


@built_once
def is_junk(text: Column | str, junk: Sequence[str] = NULL_PLACEHOLDERS) -> Column:
    """Check whether the text is null or a placeholder. Never returns null."""
    return coalesce(trim(text).isin(*junk), lit(True))


@built_once
def is_category(text: Column | str, category: str) -> Column:
    """Check whether the text equals `category`, ignoring case. Returns null for null input."""
    return upper(text) == category.upper()


@built_once
def match_key(text: Column | str) -> Column:
    """Lowercase the text using locale-independent Unicode rules."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_code(
    text: Column | str, aliases: Mapping[str, str], default: str
) -> Column:
    """Uppercase a code, replace underscores with hyphens and remove whitespace.

    `aliases` then maps variants to their canonical form, and a missing code becomes `default`.
    """
    code = coalesce(translate(upper(text), "_ \t\n\v\f\r", "-"), lit(""))
    canonical_codes = {"": default, **aliases}
    lookup = create_map(
        *(lit(value) for pair in canonical_codes.items() for value in pair)
    )
    return coalesce(try_element_at(lookup, code), code)


@built_once
def extract_id(text: Column | str, pattern: str) -> Column:
    """Return the first match of `pattern`, an empty string if none, or null for null input."""
    return regexp_extract(text, pattern, 0)


@built_once
def list_items(text: Column | str) -> Column:
    """Parse the distinct, non-empty items of a string such as "['drama', 'war']". Never null."""
    items = regexp_extract_all(coalesce(text, lit("")), lit(_LIST_ITEM), 1)
    return array_distinct(array_remove(items, ""))


@built_once
def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words. Never returns null."""
    lowercased = match_key(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def bare_letters(text: Column | str) -> Column:
    """Strip accents and remove all non-alphanumeric characters."""
    letters = (chr(code_point) for block in _ALPHABET_BLOCKS for code_point in block)
    accented = [
        letter for letter in letters if not unicodedata.is_normalized("NFD", letter)
    ]
    base_letters = (unicodedata.normalize("NFD", letter)[0] for letter in accented)
    unaccented = translate(text, "".join(accented), "".join(base_letters))
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")
