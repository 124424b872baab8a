"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from filmstrata.operators.joins import splittable_join
from filmstrata.scratch import materialize_with_count

BROADCAST_SETTING = "spark.filmstrata.corpus.maxBroadcastValues"
_MAX_BROADCAST_VALUES = 1_000_000


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id bigint, text) from `docs`, replacing null text with the empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def unnest_with_text(nested_docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct, replacing its text field with `text`.

    If present, `n_chars` is recomputed where the text changed. All other columns are preserved.
    """
    row = col("row").withField("text", col("edited"))
    row_schema = nested_docs.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("edited").cast(row_schema["n_chars"].dataType)
        text_changed = col("edited") != col("row.text")
        row = row.withField(
            "n_chars", when(text_changed, length).otherwise(col("row.n_chars"))
        )
    return (
        nested_docs.withColumn("edited", text).select(row.alias("row")).select("row.*")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a table of texts to a `lookup` table of numbers, digests and flat arrays.

    The lookup is materialized, and broadcast if its value count is within `BROADCAST_SETTING`.
    Otherwise both sides are shuffled and skewed keys are split.
    """
    values_per_column = [
        coalesce(array_size(name), lit(0)) + 1 if dtype.startswith("array") else lit(1)
        for name, dtype in lookup.dtypes
    ]
    materialized, num_values = materialize_with_count(
        lookup, F.sum(sum(values_per_column))
    )
    if num_values <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_MAX_BROADCAST_VALUES))
    ):
        return df.join(broadcast(materialized), list(join_keys), how)
    return splittable_join(df, materialized, join_keys, how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on doc_id, preserving all columns.

    Rows with a null doc_id never match, so they are always kept.
    """
    rows = nest_row(docs).withColumn("doc_id", col("row.doc_id").cast("bigint"))
    return join_lookup(
        rows, excluded_docs.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make Spark delete a job's shuffle files as soon as its result is stored."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at a few MB, since both the JVM and Python buffer them."""
    return _override_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
