"""Directory operations on any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on the session's Hadoop file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self._latest_child: JavaObject | None = None

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme, for Spark readers and writers."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, including the scheme."""
        return self._path.toUri().toASCIIString()

    def size_in_bytes(self) -> int | None:
        """Return the total size of the files at or under this path, or None if it is missing."""
        if not self._file_system.exists(self._path):
            return None
        return self._file_system.getContentSummary(self._path).getLength()

    def write_text(self, filename: str, text: str) -> None:
        """Write a small text file to this directory."""
        with closing(
            self._file_system.create(self._to_path(self._path, filename), True)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, filename: str) -> str:
        """Read a small text file from this directory."""
        with closing(
            self._file_system.open(self._to_path(self._path, filename))
        ) as stream:
            return stream.readAllBytes().decode()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching `pattern` under this directory, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last `glob` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().toString() if matches else None

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a temporary child path and delete it recursively on exit."""
        child = self._to_path(self._path, uuid4().hex)
        try:
            yield child.toString()
        finally:
            self._file_system.delete(child, True)

    @contextmanager
    def succeeding_child(self) -> Iterator[str]:
        """Yield a new child path and delete the previous one once the block succeeds."""
        child = self._to_path(self._path, uuid4().hex)
        yield child.toString()
        if self._latest_child is not None:
            self._file_system.delete(self._latest_child, True)
        self._latest_child = child

    def child_until_exit(self) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._to_path(self._path, uuid4().hex)
        self._file_system.mkdirs(child)
        self._file_system.deleteOnExit(child)
        return child.toString()

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self._file_system.globStatus(self._to_path(self._path, pattern)) or []
