"""Schemas and Parquet readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MAX_BYTES_PER_BATCH = 16 * 2**30

TITLE_COLUMNS = (
    "id",
    "title",
    "type",
    "description",
    "release_year",
    "age_certification",
    "runtime",
    "genres",
    "production_countries",
    "imdb_id",
    "imdb_score",
    "imdb_votes",
    "tmdb_popularity",
    "tmdb_score",
)
CREDIT_COLUMNS = ("person_id", "id", "name", "role")


def _build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    types = dict.fromkeys(string_columns, StringType()) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_RATING_COLUMNS = ("duration", "rating", "votes", "movie_link")

SCHEMAS = {
    "catalog_titles": _build_schema(*TITLE_COLUMNS),
    "catalog_credits": _build_schema(*CREDIT_COLUMNS),
    "ratings_merged": _build_schema(
        "title", "year", "release_date", *_RATING_COLUMNS, file_year=IntegerType()
    ),
    "ratings_listing": _build_schema(
        "title", "year", *_RATING_COLUMNS, file_year=IntegerType()
    ),
    "ratings_details": _build_schema(
        "movie_link", "release_date", file_year=IntegerType()
    ),
    "landing_files": _build_schema(
        "path", modified_at=TimestampType(), content=StringType()
    ),
    "landing_archives": _build_schema(
        archive_id=LongType(), received_at=TimestampType(), content=BinaryType()
    ),
    "load_log": _build_schema(
        entry_id=LongType(),
        archive_id=LongType(),
        status=StringType(),
        logged_at=TimestampType(),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = table_path(data_dir, "{" + name + "}")
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)
