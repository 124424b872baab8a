"""Helpers for building small tables and for comparing results with DuckDB."""

import csv
import io
import math
import os
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata import crosscheck
from filmstrata.session import build_session
from filmstrata.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def create_local_session() -> SparkSession:
    """Create a local SparkSession sized for tests."""
    test_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", test_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def add_input_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid Python worker startup in every test."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_landing_files_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of landing files from a mapping of path to content."""
    return create_df(spark, "path string, content string", files.items())


def write_files(base_dir: Path, files: Mapping[str, str]) -> None:
    """Write text files under `base_dir` from a mapping of relative path to content."""
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(content, encoding="utf-8")


def to_csv_text(*records: Sequence[str | None], ending: str = "\n") -> str:
    """Serialize the records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(records)
    return buffer.getvalue()


def to_zip_bytes(members: Iterable[tuple[str, str | bytes]]) -> bytes:
    """Build an uncompressed ZIP archive from (name, content) pairs, allowing duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def failing(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails any job that reads its rows."""
    return df.where("assert_true(spark_partition_id() < 0, 'made-up failure') IS NULL")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of `df` as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def bag(df: DataFrame) -> Counter:
    """Collect the rows of `df` as a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(df))


def run_duckdb_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over the input tables in `data_dir`, expanding library subqueries."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(crosscheck.expand_subqueries(sql))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that schema and rows match DuckDB's result; doubles may differ by summation order."""
    expected = run_duckdb_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(collect_tuples(df), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 relative tolerance for doubles."""
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _normalize_row(row: Sequence) -> tuple:
    return tuple(
        value.astimezone() if isinstance(value, datetime) else value for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
