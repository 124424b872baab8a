"""Extract ZIP archives in parallel and skip those that are already loaded."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, concat, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from filmstrata.folders import Folder
from filmstrata.scratch import materialize, materialize_with_count
from filmstrata.sources import unzip
from filmstrata.sources.versions import VersionedFolder

cloudpickle.register_pickle_by_value(unzip)

STAGING_FOLDER = "_staging"
MANIFESTS_FOLDER = "_manifests"

_MANIFEST_SCHEMA = from_arrow_schema(unzip.MANIFEST_SCHEMA)
_PROGRESS_SCHEMA = from_arrow_schema(unzip.PROGRESS_SCHEMA)
_MAX_BROADCAST_IDS = 5_000_000


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ZIP files at `path` as (archive_id, received_at, uri).

    Files are not opened, so they can be any size. The id is a hash of the file name, so each new
    delivery needs a unique name.
    """
    return spark.read.load(path, "binaryFile", pathGlobFilter="*.zip").selectExpr(
        "shiftrightunsigned(xxhash64(_metadata.file_name), 1) AS archive_id",
        "modificationTime AS received_at",
        "_metadata.file_path AS uri",
    )


def archive_extract(
    archives: DataFrame, destination: str, bytes_per_task: int = 128 * 2**20
) -> DataFrame:
    """Extract each archive, given by `content` or `uri`, into `destination`/`archive_id`.

    Writes and returns the manifest (archiveId, member, status, path, bytes, sha256). A member's
    status is 'ok', 'corrupt', or 'unsafe' if its path escapes the folder or is not a valid file
    path within it. An archive with no members produces one row, 'unreadable' or 'empty'. Only 'ok'
    members are extracted, and a single top-level folder is stripped from their paths. Files left
    in an archive's folder by an earlier attempt are moved to `_abandoned`, which no job reads.

    Archives larger than `bytes_per_task` uncompressed have their members distributed across tasks.
    `destination` must be shared by the executors and support directory renames.
    """
    spark = archives.sparkSession
    source_col = "content" if "content" in archives.columns else "uri"
    with Folder(
        spark, f"{destination}/{STAGING_FOLDER}"
    ).temporary_child() as staging_path:
        uris = Folder(spark, destination).uri, Folder(spark, staging_path).uri
        extractor = unzip.ArchiveExtractor(*uris, bytes_per_task)
        progress, num_parts = materialize_with_count(
            archives.select("archive_id", source_col).mapInArrow(
                extractor.start, _PROGRESS_SCHEMA
            ),
            approx_count_distinct(concat("tree", "part")),
        )
        if num_parts:
            progress = _finish_large_archives(progress, extractor, num_parts)
        manifest_folder = VersionedFolder(spark, f"{destination}/{MANIFESTS_FOLDER}")
        version = manifest_folder.write(progress.select(_MANIFEST_SCHEMA.names))
        return manifest_folder.read([version], _MANIFEST_SCHEMA)


def _finish_large_archives(
    progress: DataFrame, extractor: unzip.ArchiveExtractor, num_tasks: int
) -> DataFrame:
    """Extract the remaining parts, then publish their archives."""
    pending_parts = progress.where("part IS NOT NULL").repartition(
        num_tasks, "tree", "part"
    )
    extracted = materialize(
        pending_parts.groupBy("tree", "part").applyInArrow(
            lambda part: extractor.unpack_part(part), _PROGRESS_SCHEMA
        )
    )
    archives = extracted.groupBy("archiveId", "tree").agg(
        expr("bool_or(status = 'ok')")
    )
    archives.foreach(lambda archive: extractor.publish(*archive))
    return progress.where("part IS NULL").unionByName(extracted)


def read_manifests(spark: SparkSession, destination: str) -> DataFrame:
    """Read the manifests of all completed `archive_extract` runs for `destination`."""
    manifest_folder = VersionedFolder(spark, f"{destination}/{MANIFESTS_FOLDER}")
    return manifest_folder.read(manifest_folder.versions(), _MANIFEST_SCHEMA)


def skip_loaded(archives: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the archives that have no entry with status 'loaded' in `load_log`."""
    loaded_ids = load_log.where("status = 'loaded'").select("archive_id").distinct()
    pending_ids = archives.select("archive_id").join(
        loaded_ids, "archive_id", "left_anti"
    )
    # Materialize the ids first so they can usually be broadcast, avoiding a shuffle of the content.
    materialized_ids, num_ids = materialize_with_count(pending_ids, count("archive_id"))
    ids_to_load = (
        broadcast(materialized_ids)
        if num_ids <= _MAX_BROADCAST_IDS
        else materialized_ids
    )
    return archives.join(ids_to_load, "archive_id", "left_semi")
