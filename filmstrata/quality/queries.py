"""Data quality audit queries, each run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans.views import raw_view
from filmstrata.quality import files, rows, values
from filmstrata.sources.tables import read_table, read_tables

_BOTH_SOURCES = ("catalog_titles", "ratings_merged")
_CATALOG = ("catalog_titles", "catalog_credits")
_RATINGS_FAMILIES = ("ratings_listing", "ratings_details", "ratings_merged")


def header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV header field to its bronze and silver column names and flag collisions."""
    return files.header_names(read_table(spark, data_dir, "landing_files"))


def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed records in each CSV file that a load silently accepts."""
    return files.csv_record_audit(read_table(spark, data_dir, "landing_files"))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that are missing from deliveries or are not read by any job."""
    return files.landing_completeness(read_table(spark, data_dir, "landing_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or reordered in the ratings files from year to year."""
    return files.header_drift(read_table(spark, data_dir, "landing_files"))


def resent_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archives that duplicate a previously received archive."""
    return files.find_duplicate_archives(
        read_table(spark, data_dir, "landing_archives")
    )


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in every raw string column."""
    table_names = _CATALOG + _RATINGS_FAMILIES
    return values.blank_profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of every catalog listing; non-numeric values become null."""
    return values.cast_title_numbers(read_table(spark, data_dir, "catalog_titles"))


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed numbers that would fail a strict refresh."""
    return values.strict_cast_failures(raw_view(spark, data_dir))


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title to its cleaned title and match key."""
    return values.title_keys(*read_tables(spark, data_dir, *_BOTH_SOURCES))


def certification_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw age certification to its standard code."""
    return values.certification_codes(read_table(spark, data_dir, "catalog_titles"))


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw duration into minutes."""
    return values.profile_durations(read_table(spark, data_dir, "ratings_merged"))


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw vote count with both floating-point and exact arithmetic."""
    return values.profile_votes(*read_tables(spark, data_dir, *_BOTH_SOURCES))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the release year for each distinct raw (date, year) pair."""
    return values.release_years(read_table(spark, data_dir, "ratings_merged"))


def silver_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and retained between raw and silver for each source."""
    return rows.silver_row_funnel(*read_tables(spark, data_dir, *_BOTH_SOURCES))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (title, year) keys for which deduplication drops rows."""
    return rows.duplicate_groups(*read_tables(spark, data_dir, *_BOTH_SOURCES))


def credit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the title ids that lack a listing, credits or a director."""
    return rows.credit_integrity(*read_tables(spark, data_dir, *_CATALOG))


def ratings_family_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile movie ids across the three ratings file families for each year folder."""
    return rows.ratings_family_reconcile(
        *read_tables(spark, data_dir, *_RATINGS_FAMILIES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles and title ids that account for at least 0.5% of rows."""
    return rows.find_hot_keys(raw_view(spark, data_dir))
