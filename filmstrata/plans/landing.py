"""Landing area: extract each delivered archive once, into its own folder."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_timestamp,
    expr,
    lit,
    xxhash64,
)

from filmstrata.sources.archives import archive_extract, read_manifests, skip_loaded
from filmstrata.sources.csv_files import read_csv_folder, with_empty_files
from filmstrata.sources.tables import SCHEMAS
from filmstrata.sources.versions import VersionedFolder
from filmstrata.sources.warehouse import Warehouse


class LandingArea:
    """A shared folder containing extracted archives, their manifests and a load log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = VersionedFolder(spark, f"{root}/_log")

    @classmethod
    def of(cls, warehouse: Warehouse) -> "LandingArea":
        """Return the landing area under the warehouse root."""
        return cls(warehouse.spark, f"{warehouse.root}/landing")

    def land(self, archives: DataFrame) -> DataFrame:
        """Extract archives, even if already loaded, log the outcomes and return the manifest."""
        manifest = archive_extract(archives, self.root)
        self._record(_summarize_outcomes(manifest), "archiveId", col("outcome"))
        return manifest

    def land_pending(
        self, archives: DataFrame, previous_log: DataFrame | None = None
    ) -> DataFrame:
        """Extract from scratch the archives not marked loaded in this area's log or `previous_log`.

        Returns (archiveId, earlierStarts, files, bytes, rejectedMembers, outcome) for each. An
        archive is logged as loaded only after its files are written, so an interrupted job is
        safe to retry.
        """
        history = (
            self.log() if previous_log is None else self.log().unionByName(previous_log)
        )
        pending = skip_loaded(archives, history)
        self._record(pending, "archive_id", lit("started"))
        outcomes = _summarize_outcomes(self.land(pending))
        previous_attempts = (
            history.filter("status = 'started'")
            .groupBy(col("archive_id").alias("archiveId"))
            .agg(count_distinct("entry_id").alias("earlierStarts"))
        )
        return previous_attempts.join(outcomes, "archiveId", "right").fillna(
            {"earlierStarts": 0}
        )

    def log(self) -> DataFrame:
        """Read this area's load log: (entry_id, archive_id, status, logged_at)."""
        return self._log.read(self._log.versions(), SCHEMAS["load_log"])

    def files(self) -> DataFrame:
        """Read the landed CSV files as (path, content), each path prefixed with its archive id."""
        empty_paths = (
            read_manifests(self.spark, self.root)
            .filter("bytes = 0 AND endswith(path, '.csv')")
            .selectExpr("concat(archiveId, '/', path) AS path")
            .distinct()
        )
        return with_empty_files(read_csv_folder(self.spark, self.root), empty_paths)

    def _record(self, archives: DataFrame, id_column: str, status: Column) -> None:
        entries = archives.select(
            xxhash64(lit(uuid4().hex), id_column),
            id_column,
            status,
            current_timestamp(),
        )
        self._log.write(entries.toDF(*SCHEMAS["load_log"].names))


def _summarize_outcomes(manifest: DataFrame) -> DataFrame:
    totals = manifest.groupBy("archiveId").agg(
        expr("count_if(status = 'ok') AS files"),
        expr("coalesce(sum(bytes), 0) AS bytes"),
        expr("count_if(status IN ('unsafe', 'corrupt')) AS rejectedMembers"),
    )
    return totals.withColumn("outcome", expr("if(files > 0, 'loaded', 'failed')"))
