"""Schemas and Parquet readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Selects the 25% of documents whose labels are held out for model evaluation.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for training, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
