"""Executor-side ingestion: extract ZIP archives to shared storage.

This module is shipped to the executors in full, so it imports nothing else from the package.
"""

import errno
import hashlib
import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

ABANDONED_FOLDER = "_abandoned"

MANIFEST_SCHEMA = pa.schema(
    {
        "archiveId": pa.int64(),
        "member": pa.string(),
        "status": pa.string(),
        "path": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

# In-progress manifest: a member with a non-null `part` is pending extraction from `uri` to `tree`.
PROGRESS_SCHEMA = pa.schema(
    [
        *MANIFEST_SCHEMA,
        ("uri", pa.string()),
        ("tree", pa.string()),
        ("part", pa.int64()),
    ]
)

_CHUNK_BYTES = 2**20

# Creating a file takes about as long as writing this many bytes.
_BYTES_PER_FILE = 2**16

# All common file systems accept names of this length. Longer names are checked against storage.
_SAFE_NAME_BYTES = 255


class _CorruptArchiveError(Exception):
    """An archive or member cannot be read. Unlike a storage error, this is not retryable."""


class ArchiveExtractor:
    """Extracts each archive to a staging directory and publishes it with a single rename.

    A lost or retried task therefore never leaves a partial archive in the destination.
    """

    def __init__(self, destination_uri: str, staging_uri: str, bytes_per_task: int):
        self._storage, self._destination = fs.FileSystem.from_uri(destination_uri)
        _, self._staging = fs.FileSystem.from_uri(staging_uri)
        self._staging_uri = staging_uri
        self._bytes_per_task = bytes_per_task

    def start(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract and publish archives that fit in one task, and split larger ones into parts.

        Each input row holds an archive ID and either the archive's bytes or its file URI.
        """
        for batch in batches:
            for archive_id, source in zip(batch[0].to_pylist(), batch[1], strict=True):
                rows = self._start(archive_id, source.as_py())
                yield pa.RecordBatch.from_pylist(rows, PROGRESS_SCHEMA)

    def unpack_part(self, part: pa.Table) -> pa.Table:
        """Extract one part of a large archive."""
        rows = part.to_pylist()
        with _open(rows[0]["uri"]) as file:
            archive = zipfile.ZipFile(file)
            member_order = {
                info.filename: index for index, info in enumerate(archive.infolist())
            }
            rows.sort(key=lambda row: member_order[row["member"]])
            return pa.Table.from_pylist(
                [self._unpack(archive, row) for row in rows], part.schema
            )

    def publish(self, archive_id: int, tree: str, has_files: bool) -> None:
        """Publish `tree` as the archive's directory, moving old output to `ABANDONED_FOLDER`."""
        if has_files and not self._exists(tree):
            return  # Already published by an earlier attempt of this task.
        target = f"{self._destination}/{archive_id}"
        if self._exists(target):
            abandoned_dir = f"{self._destination}/{ABANDONED_FOLDER}"
            self._storage.create_dir(abandoned_dir)
            self._storage.move(target, f"{abandoned_dir}/{archive_id}-{uuid4().hex}")
        if has_files:
            self._storage.move(tree, target)

    def _start(self, archive_id: int, source: bytes | str) -> list[dict]:
        tree = f"{self._staging}/{uuid4().hex}"
        self._storage.create_dir(tree)
        with _open(source) as file:
            try:
                with _translate_read_errors():
                    archive = zipfile.ZipFile(file)
                members = list(self._plan(archive, tree)) or [{"status": "empty"}]
            except _CorruptArchiveError:
                members = [{"status": "unreadable"}]
            rows = [
                {"archiveId": archive_id, "tree": tree} | member for member in members
            ]
            if any(row.get("part") for row in rows):
                uri = source if isinstance(source, str) else self._share(source)
                return [row | {"uri": uri} for row in rows]
            rows = [
                self._unpack(archive, row) if "part" in row else row for row in rows
            ]
        self.publish(archive_id, tree, any(row["status"] == "ok" for row in rows))
        return rows

    def _share(self, content: bytes) -> str:
        """Stage an archive on shared storage for other tasks to read, and return its URI."""
        name = f"{uuid4().hex}.zip"
        self._write([content], f"{self._staging}/{name}")
        return f"{self._staging_uri}/{name}"

    def _plan(self, archive: zipfile.ZipFile, tree: str) -> Iterator[dict]:
        """Assign each file in the archive an output path and a part, or mark it 'unsafe'.

        If a file's path is also a parent directory of other members, they share one part so
        that archive order resolves the conflict.
        """
        members = _deduplicate_members(archive)
        names = [info.filename for info in members]
        safe_names = {
            name
            for name in names
            if not _is_unsafe_path(name) and self._has_room(tree, name)
        }
        top_folder = _common_top_folder(safe_names)
        file_paths = {_path_segments(name) for name in safe_names}
        part_by_prefix, cost_bytes = {}, 0
        for name, info in zip(names, members, strict=True):
            if name not in safe_names:
                yield {"member": name, "status": "unsafe"}
                continue
            prefixes = accumulate((segment,) for segment in _path_segments(name))
            shortest_prefix = min(file_paths.intersection(prefixes))
            part = part_by_prefix.setdefault(
                shortest_prefix, cost_bytes // self._bytes_per_task
            )
            yield {"member": name, "path": name.removeprefix(top_folder), "part": part}
            cost_bytes += min(info.file_size + _BYTES_PER_FILE, self._bytes_per_task)

    def _has_room(self, tree: str, name: str) -> bool:
        """Return whether `name` has segments and fits the file system's name and path limits."""
        segments = _path_segments(name)
        try:
            if len(name.encode()) > _SAFE_NAME_BYTES:
                for path in (*segments, "/".join(segments)):
                    self._storage.get_file_info(f"{tree}/{path}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return False
        return bool(segments)

    def _unpack(self, archive: zipfile.ZipFile, row: dict) -> dict:
        paths = list(
            accumulate([row["tree"], *_path_segments(row["path"])], posixpath.join)
        )
        *parent_infos, target_info = self._storage.get_file_info(paths)
        if target_info.type == fs.FileType.Directory or any(
            info.is_file for info in parent_infos
        ):
            return row | {"status": "unsafe", "path": None, "part": None}
        temp_path = f"{self._staging}/{uuid4().hex}.partial"
        try:
            size, digest = self._write(_read_chunks(archive, row["member"]), temp_path)
        except _CorruptArchiveError:
            return row | {"status": "corrupt", "path": None, "part": None}
        self._storage.create_dir(paths[-2])
        self._storage.move(temp_path, paths[-1])
        return row | {"status": "ok", "bytes": size, "sha256": digest, "part": None}

    def _write(self, chunks: Iterable[bytes], path: str) -> tuple[int, str]:
        size, digest = 0, hashlib.sha256()
        with self._storage.open_output_stream(path, compression=None) as output:
            for chunk in chunks:
                size += output.write(chunk)
                digest.update(chunk)
        return size, digest.hexdigest()

    def _exists(self, path: str) -> bool:
        return self._storage.get_file_info(path).type != fs.FileType.NotFound


def _deduplicate_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the archive's files in order, keeping the last entry for each normalized path."""
    last_by_path = {}
    for info in reversed(archive.infolist()):
        if not info.is_dir():
            name = info.filename
            last_by_path.setdefault(
                name if _is_unsafe_path(name) else _path_segments(name), info
            )
    return list(reversed(last_by_path.values()))


def _is_unsafe_path(name: str) -> bool:
    return name.startswith("/") or ".." in name.split("/")


def _common_top_folder(names: Iterable[str]) -> str:
    """Return the top-level directory shared by all names, with its slash, or an empty string."""
    top_folders = {name[: name.find("/") + 1] for name in names}
    return top_folders.pop() if len(top_folders) == 1 else ""


def _path_segments(path: str) -> tuple[str, ...]:
    return tuple(segment for segment in path.split("/") if segment not in ("", "."))


def _open(source: bytes | str) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    storage, path = fs.FileSystem.from_uri(quote(source, safe=punctuation))
    return storage.open_input_file(path)


def _read_chunks(archive: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    with _translate_read_errors(), archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    """Re-raise the various exceptions from zipfile and its codecs as `_CorruptArchiveError`."""
    try:
        yield
    except Exception as error:
        # Storage and memory errors do not indicate a corrupt archive and must fail the task.
        if isinstance(error, MemoryError) or getattr(error, "errno", None):
            raise
        raise _CorruptArchiveError from error
