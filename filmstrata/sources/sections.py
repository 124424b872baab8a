"""Executor-side helpers for reading CSV files that are too large for a single row.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Matches a newline-terminated record: unquoted text, complete quoted fields, and quotes inside
# unquoted fields. An unclosed quote does not match, so a split never falls inside a field.
_RECORD_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_HEADER_RE = re.compile(rb"(?:\r?\n)*+" + _RECORD_PATTERN)
_COMPLETE_RECORDS_RE = re.compile(rb"(?:%b)*+" % _RECORD_PATTERN)

# A quote that is still unclosed after this many bytes is treated as a stray quote.
_MAX_RECORD_BYTES = 128 * 2**20


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(quote(uri, safe=punctuation))
    return filesystem.open_input_file(path)


def plan_sections(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Expand each (path, uri) row into one row per file section, adding `section` and `bounds`."""
    for batch in batches:
        for file in batch.to_pylist():
            with _open(file["uri"]) as stream:
                sections = enumerate(find_sections(stream, size))
                rows = [
                    file | {"section": i, "bounds": bounds} for i, bounds in sections
                ]
            yield pa.RecordBatch.from_pylist(rows)


def find_sections(
    stream: BinaryIO, size: int, max_record_bytes: int = _MAX_RECORD_BYTES
) -> Iterator[tuple[int, int, int]]:
    """Split a CSV file at record boundaries roughly every `size` bytes.

    Yields (header length, start offset, end offset) for each section.
    """
    header_length, start, buffer = 0, 0, b""
    while block := stream.read(size):
        buffer += block
        if not start and (
            header_match := _HEADER_RE.match(buffer.removeprefix(BOM_UTF8))
        ):
            header_length = start = (
                len(buffer) - len(header_match.string) + header_match.end()
            )
            buffer = buffer[start:]
        length = _COMPLETE_RECORDS_RE.match(buffer).end() if start else 0
        if not length and len(buffer) > max_record_bytes:
            length = buffer.find(b"\n") + 1 or len(buffer)
        if length:
            yield header_length, start, start + length
            start, buffer = start + length, buffer[length:]
    yield header_length, start, start + len(buffer)


def read_sections(uris: pa.Array, bounds: pa.Array) -> pa.Array:
    """Read each section as a standalone CSV, with the file's header prepended."""
    contents = []
    for uri, (header_length, start, end) in zip(
        uris.to_pylist(), bounds.to_pylist(), strict=True
    ):
        with _open(uri) as file:
            contents.append(
                file.read_at(header_length, 0) + file.read_at(end - start, start)
            )
    return pa.array(contents, pa.binary())
