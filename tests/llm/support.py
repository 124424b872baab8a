"""Helpers for building small synthetic corpora and reading the sample tables."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmstrata.llm.tables import SCHEMAS
from tests.support import create_df, sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key block spans score id size kept start chunk sketch space length ids".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("unrelated")))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns operators must ignore and preserve."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random lowercase words separated by spaces."""
    lengths = rng.choices(range(2, 9), k=num_words)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=length)) for length in lengths
    )


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir('sf0.01')}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


def run_reference_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run SQL in DuckDB against the corpus tables it references and return the sorted rows."""
    connection = duckdb.connect()
    for name in filter(statement.__contains__, SCHEMAS):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return sorted(connection.sql(statement).fetchall())
