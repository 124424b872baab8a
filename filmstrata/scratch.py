"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from filmstrata.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`.

    Only local sessions may omit the checkpoint directory; they fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmstrata-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for output that the caller wants to keep."""
    return f"{shared_folder(spark)}/filmstrata-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. The files are kept until the application exits.

    This truncates the lineage and gives downstream plans accurate size statistics for choosing
    a join strategy.
    """
    spark = df.sparkSession
    path = f"{_temp_results_folder(spark, shared_folder(spark))}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and evaluate the integer aggregate `count_expr` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count_expr.alias("counter")))
    return materialized_df, observation.get["counter"] or 0


class OverwriteScratchTable:
    """An intermediate table overwritten on each iteration. Only the latest version is retained."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, _temp_results_folder(spark, shared_folder(spark)))

    def rewrite(self, df: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
        """Overwrite the table with `df`, returning the same pair as `materialize_with_count`.

        `df` may read from the previous version, which is deleted after the write.
        """
        observation = Observation()
        with self._folder.succeeding_child() as path:
            df.observe(observation, count_expr.alias("counter")).write.parquet(path)
        return (
            df.sparkSession.read.schema(df.schema).parquet(path),
            observation.get["counter"] or 0,
        )


class AppendScratchTable:
    """An append-only intermediate table whose batches are read as a single DataFrame."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self._path = (
            f"{_temp_results_folder(spark, shared_folder(spark))}/{uuid4().hex}"
        )
        self._reader = spark.read.schema(schema).option("recursiveFileLookup", True)

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Append `df` and return the written batch and its row count."""
        path = f"{self._path}/{uuid4().hex}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(path)
        return self._reader.parquet(path), observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._reader.parquet(self._path)


@contextmanager
def staged(
    df: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block and read it in the session `spark`.

    Filters on the `partition_by` column benefit from partition pruning.
    """
    with Folder(spark, shared_folder(spark)).temporary_child() as path:
        df.write.parquet(path, partitionBy=partition_by)
        yield spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitions and their row order."""
    folder = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


@lru_cache(maxsize=8)
def _temp_results_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).child_until_exit()
