"""Expressions for parsing date strings and deriving years and decades."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rlike, trim, try_to_date, when

from filmstrata.functions.building import built_once

# Release date format used by the ratings site.
_LONG_DATE_FORMAT = "MMMM d, yyyy"

# Validate the format first so the result does not depend on the session's time parser policy.
_LONG_DATE_PATTERN = (
    r"(?i)\A(?:January|February|March|April|May|June|July|August|September|October|November"
    r"|December) \d{1,2}, \d{4}\z"
)


@built_once
def written_date(text: Column | str) -> Column:
    """Parse a date such as 'July 16, 2019'. Return null for other formats and invalid dates."""
    trimmed = trim(text)
    parsed_date = try_to_date(trimmed, _LONG_DATE_FORMAT)
    return when(rlike(trimmed, lit(_LONG_DATE_PATTERN)), parsed_date)


def written_year(text: Column | str) -> Column:
    """Extract the year from a date string parsed by `written_date`."""
    return F.year(written_date(text))


def year_with_fallback(date_text: Column | str, year: Column | str) -> Column:
    """Extract the year from `date_text`, falling back to `year` if parsing fails."""
    return coalesce(written_year(date_text), year)


def decade(year: Column) -> Column:
    """Truncate the year toward zero to a multiple of ten."""
    return year - year % 10
