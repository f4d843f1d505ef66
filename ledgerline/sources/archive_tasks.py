"""Code that runs inside Spark tasks for archive handling.

The module is registered to be pickled by value: every task carries these
functions, and the values they use, with it, so executors need no installed
copy of the package.  The functions themselves use only the standard library
and pyarrow.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import shutil
import sys
import uuid
import zipfile
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from ledgerline.schemas import ORDER_FIELDS

# Flush an output batch once it holds this many uncompressed bytes.
BATCH_BYTES = 64 * 1024 * 1024
COPY_BYTES = 1024 * 1024

STAGED = pa.schema(
    [
        ("archive_path", pa.string()),
        ("position", pa.int32()),
        ("member_path", pa.string()),
        ("file_name", pa.string()),
        ("bytes", pa.int64()),
        ("staged", pa.string()),
    ]
)


def is_csv_member(name: str, suffix: str = ".csv") -> bool:
    return not name.endswith("/") and name.lower().endswith(suffix.lower())


def extract_members(batches: Iterator[pa.RecordBatch], suffix: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("archive_path", pa.string()),
            ("position", pa.int32()),
            ("member_path", pa.string()),
            ("file_name", pa.string()),
            ("bytes", pa.int64()),
            ("content", pa.binary()),
        ]
    )
    out = {name: [] for name in schema.names}
    held = 0
    for batch in batches:
        paths = batch.column("archive_path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as archive:
                for position, info in enumerate(archive.infolist()):
                    if not is_csv_member(info.filename, suffix):
                        continue
                    data = archive.read(info)
                    for name, value in (
                        ("archive_path", path),
                        ("position", position),
                        ("member_path", info.filename),
                        ("file_name", info.filename.rsplit("/", 1)[-1]),
                        ("bytes", len(data)),
                        ("content", data),
                    ):
                        out[name].append(value)
                    held += len(data)
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out = {name: [] for name in schema.names}
                held = 0
    if out["archive_path"]:
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _local_path(path: str) -> str | None:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def _filesystem(path: str):
    from pyarrow import fs

    local = _local_path(path)
    if local is not None:
        return fs.LocalFileSystem(), local.rstrip("/")
    filesystem, base = fs.FileSystem.from_uri(path)
    return filesystem, base.rstrip("/")


def write_files(batches: Iterator[pa.RecordBatch], bronze_dir: str) -> Iterator[pa.RecordBatch]:
    filesystem, base = _filesystem(bronze_dir)
    filesystem.create_dir(base, recursive=True)
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content")
        for i, name in enumerate(names):
            # Write under a hidden temporary name, then rename: a retried task
            # rewrites the same bytes and readers never see half a file.
            temporary = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary) as stream:
                stream.write(contents[i].as_py())
            filesystem.move(temporary, f"{base}/{name}")
        yield pa.RecordBatch.from_arrays([batch.column("file_name"), pc.binary_length(contents).cast(pa.int64())], ["file_name", "bytes"])


def stage_members(batches: Iterator[pa.RecordBatch], suffix: str, staging_dir: str) -> Iterator[pa.RecordBatch]:
    """Write every CSV member of the archives to ``staging_dir`` and describe it.

    The name of a staged file follows from its archive and position, so a
    task that runs again writes the same files.
    """
    filesystem, base = _filesystem(staging_dir)
    filesystem.create_dir(base, recursive=True)
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("archive_path").to_pylist()):
            rows = []
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as archive:
                for position, info in enumerate(archive.infolist()):
                    if is_csv_member(info.filename, suffix):
                        staged = f"{hashlib.sha256(path.encode()).hexdigest()}-{position}"
                        with archive.open(info) as member, filesystem.open_output_stream(f"{base}/{staged}") as stream:
                            shutil.copyfileobj(member, stream, COPY_BYTES)
                        rows.append((path, position, info.filename, info.filename.rsplit("/", 1)[-1], info.file_size, staged))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), STAGED.types)], schema=STAGED)


def publish_members(batches: Iterator[pa.RecordBatch], staging_dir: str, bronze_dir: str) -> Iterator[pa.RecordBatch]:
    """Move the staged files of the winning members to their names in ``bronze_dir``."""
    filesystem, staging = _filesystem(staging_dir)
    _, base = _filesystem(bronze_dir)
    for batch in batches:
        for staged, name in zip(batch.column("staged").to_pylist(), batch.column("file_name").to_pylist()):
            # A task that runs again finds its files moved already.
            if filesystem.get_file_info(f"{staging}/{staged}").is_file:
                filesystem.move(f"{staging}/{staged}", f"{base}/{name}")
        yield batch.select(["file_name", "archive_path", "member_path", "bytes"])


def csv_fields(text: str) -> list[str]:
    """Fields of one record; a carriage return within is text like any other."""
    if "\r" not in text:
        return next(csv.reader([text]), [])
    # The csv module takes a bare carriage return for a line end.
    unused = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    return [field.replace(unused, "\r") for field in next(csv.reader([text.replace("\r", unused)]), [])]


def csv_records(text: str) -> Iterator[tuple[int, list[str]]]:
    """Fields of every record, with the number (from 0) of its first line.

    A quoted field may go on in the next lines, but only where that completes
    the record and none of those lines is a record of its own.  So a quote
    that is never closed costs its own line and no others.
    """
    csv.field_size_limit(2**31 - 1)
    lines = re.split("\r?\n", text)
    width = len(ORDER_FIELDS)
    opening = [i for i, line in enumerate(lines) if line.count('"') % 2]
    closing = dict(zip(opening, opening[1:]))
    i = 0
    while i < len(lines):
        record, used = csv_fields(lines[i]), 1
        end = closing.get(i)
        if end is not None and not any(len(csv_fields(line)) >= width for line in lines[i + 1 : end + 1]):
            joined = csv_fields("\n".join(lines[i : end + 1]))
            if len(joined) == width:
                record, used = joined, end + 1 - i
        yield i, record
        i += used


def split_lines(batches: Iterator[pa.RecordBatch], bronze_dir: str) -> Iterator[pa.RecordBatch]:
    names = ["file_name", "line_no", "fields"] + ORDER_FIELDS
    types = [pa.string(), pa.int32(), pa.int32()] + [pa.string()] * len(ORDER_FIELDS)
    schema = pa.schema(list(zip(names, types)))
    filesystem, base = _filesystem(bronze_dir)
    for batch in batches:
        for file_name in batch.column("file_name").to_pylist():
            out = {name: [] for name in names}
            with filesystem.open_input_stream(f"{base}/{file_name}", compression=None) as stream:
                text = stream.read().decode("utf-8", errors="replace")
            for line_no, record in csv_records(text):
                if not record or line_no == 0:  # columns bind by position, so the header is not read
                    continue
                out["file_name"].append(file_name)
                out["line_no"].append(line_no)
                out["fields"].append(len(record))
                for j, name in enumerate(ORDER_FIELDS):
                    out[name].append(record[j] if j < len(record) else None)
            yield pa.RecordBatch.from_pydict(out, schema=schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
