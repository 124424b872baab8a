"""Versioned Spark output directories that expose only committed writes."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmstrata.folders import Folder

_VERSION_GLOB = "v[0-9]*"
SUCCESS_MARKER_GLOB = f"{_VERSION_GLOB}/_SUCCESS"
_LABEL_PATTERN = r"[\w.-]*"
_VERSION_PATH_RE = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-?(?P<label>{_LABEL_PATTERN}))(?:/_SUCCESS)?"
)


class Version(NamedTuple):
    """A single write to a `VersionedFolder`, with its caller-supplied label."""

    number: int
    label: str
    path: str


def _parse_version(path: str) -> Version:
    match = _VERSION_PATH_RE.fullmatch(path)
    return Version(int(match["number"]), match["label"], match["path"])


class VersionedFolder:
    """Stores each write in a new subdirectory, committed once Spark adds the `_SUCCESS` marker.

    An interrupted write therefore leaves existing data intact. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._file_format = file_format

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [
            _parse_version(marker) for marker in self._folder.glob(SUCCESS_MARKER_GLOB)
        ]

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        marker = self._folder.last_match(SUCCESS_MARKER_GLOB)
        return _parse_version(marker) if marker else None

    def superseded(self) -> list[str]:
        """Return the paths of all versions before the latest commit, committed or not."""
        latest = self.latest()
        all_versions = (
            map(_parse_version, self._folder.glob(_VERSION_GLOB)) if latest else ()
        )
        return [
            version.path for version in all_versions if version.number < latest.number
        ]

    def read(self, versions: Iterable[Version], schema: StructType) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        reader = self._spark.read.format(self._file_format).schema(schema)
        return reader.load([version.path for version in versions])

    def write(self, df: DataFrame, label: str = "") -> Version:
        """Write `df` as the next version."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        previous_path = self._folder.last_match(_VERSION_GLOB)
        number = _parse_version(previous_path).number + 1 if previous_path else 1
        path = f"{self.path}/v{number:09d}" + (f"-{label}" if label else "")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(path, self._file_format)
        return Version(number, label, path)
