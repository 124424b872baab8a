"""Delivery layout: the expected source files and their target raw tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    regexp_replace,
    substring_index,
    try_element_at,
)

from filmstrata.functions.building import complex_literal
from filmstrata.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS

# Year folders to ingest.
YEARS = range(2010, 2026)


@dataclass(frozen=True)
class FileFamily:
    """A delivery's source files for one raw table: a single file, or one per year."""

    origin: str
    name: str
    pattern: str
    columns: tuple[str, ...]
    years: Sequence[int] = ()

    @property
    def table(self) -> str:
        """The qualified name of the raw table."""
        return f"bronze.{self.origin}_{self.name}_raw"

    @property
    def source(self) -> str:
        """The value of the table's `source` lineage column."""
        return f"{self.origin}_{self.name}_csv"

    @property
    def files(self) -> dict[str, int | None]:
        """A mapping from each expected file's delivery-relative path to its year."""
        year_by_path = {
            self.pattern.replace("{year}", str(year)): year for year in self.years
        }
        return year_by_path or {self.pattern: None}

    @property
    def year_column(self) -> tuple[str, ...]:
        """The table's column for the folder year, if it has one."""
        return ("fileYear",) if self.years else ()


class Layout(NamedTuple):
    """The five file families of a delivery."""

    titles: FileFamily
    credits: FileFamily
    listing: FileFamily
    details: FileFamily
    merged: FileFamily

    @property
    def catalog(self) -> tuple[FileFamily, ...]:
        """The families included in every delivery."""
        return self.titles, self.credits

    @property
    def ratings(self) -> tuple[FileFamily, ...]:
        """The yearly families, which a delivery may omit entirely."""
        return self.listing, self.details, self.merged


def delivery_layout(
    catalog_folder: str = "catalog",
    ratings_folder: str = "ratings",
    listing_name: str = "movies",
    years: Sequence[int] = YEARS,
) -> Layout:
    """Build a delivery layout, optionally overriding the folders, listing file name or years."""

    def build_yearly_family(name: str, file_name: str, *columns: str) -> FileFamily:
        pattern = f"{ratings_folder}/{{year}}/{file_name}_{{year}}.csv"
        return FileFamily("ratings", name, pattern, columns, tuple(years))

    rating_columns = ("Duration", "Rating", "Votes", "Movie_Link")
    return Layout(
        FileFamily("catalog", "titles", f"{catalog_folder}/titles.csv", TITLE_COLUMNS),
        FileFamily(
            "catalog", "credits", f"{catalog_folder}/credits.csv", CREDIT_COLUMNS
        ),
        build_yearly_family("listing", listing_name, "Title", "year", *rating_columns),
        build_yearly_family(
            "details", "advanced_movies_details", "Movie_Link", "release_date"
        ),
        build_yearly_family(
            "merged",
            "merged_movies_data",
            "Title",
            "year",
            "release_date",
            *rating_columns,
        ),
    )


LAYOUT = delivery_layout()


def with_delivery(files: DataFrame) -> DataFrame:
    """Split each `path` at its first slash into `delivery` and `relativePath`."""
    return files.withColumns(
        {
            "delivery": substring_index("path", "/", 1),
            "relativePath": regexp_replace("path", r"\A[^/]*/?", ""),
        }
    )


def with_family(files: DataFrame, families: Iterable[FileFamily]) -> DataFrame:
    """Apply `with_delivery` and add `family` and `fileYear`, both null for unmatched files."""
    expected = {
        path: {"family": family.name, "fileYear": year}
        for family in families
        for path, year in family.files.items()
    }
    lookup = complex_literal(
        expected, "map<string, struct<family: string, fileYear: int>>"
    )
    enriched = with_delivery(files).withColumn(
        "_role", try_element_at(lookup, "relativePath")
    )
    return enriched.select("*", "_role.*").drop("_role")


def filter_by_family(files: DataFrame, families: Sequence[FileFamily]) -> DataFrame:
    """Apply `with_family` and keep the files that belong to one of `families`."""
    # Unlike the family lookup, this coarse predicate can be pushed down to the scan.
    substrings = (max(family.pattern.split("{year}"), key=len) for family in families)
    prefilter = reduce(
        or_, (col("path").contains(substring) for substring in substrings)
    )
    return with_family(files.filter(prefilter), families).filter(isnotnull("family"))
