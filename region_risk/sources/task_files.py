"""List, read and write files inside Python tasks, where the Hadoop FileSystem API is unavailable.

This module is pickled by value for the executors, so it imports nothing from this package.
"""

import csv
import io
import re
import string
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def list_folders(uris: dict[str, str], folders: Batches) -> Batches:
    """Yield the ``file_name`` and ``size_bytes`` of the files in each ``folder`` that exists."""
    for row in _iter_rows(folders):
        file_system, path = resolve_uri(uris[row["folder"]])
        entries = file_system.get_file_info(FileSelector(path, allow_not_found=True))
        files = [
            row | {"file_name": entry.base_name, "size_bytes": entry.size}
            for entry in entries
            if entry.is_file
        ]
        if files:
            yield pa.RecordBatch.from_pylist(files)


def read_files(uris: dict[str, str], files: Batches) -> Batches:
    """Read each file given by ``folder`` and ``file_name``, and add its bytes as ``content``."""
    for file in _iter_rows(files):
        file_system, path = resolve_uri(uris[file["folder"]])
        with file_system.open_input_file(f"{path}/{file['file_name']}") as source:
            yield pa.RecordBatch.from_pylist([file | {"content": source.read()}])


def write_files(folder_uri: str, files: Batches) -> Batches:
    """Write each ``content`` to its ``file_name``, and yield the row without the content.

    An existing file is replaced atomically, so a failed task leaves no partial file under its name.
    """
    file_system, folder = resolve_uri(folder_uri)
    file_system.create_dir(folder)
    for file in _iter_rows(files):
        if "/" in file["file_name"]:
            raise ValueError(f"not a file name: {file['file_name']}")
        temp_path = f"{folder}/.landing-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as target:
            target.write(file.pop("content"))
        file_system.move(temp_path, f"{folder}/{file['file_name']}")
        yield pa.RecordBatch.from_pylist([file])


def read_csv_header(uri: str) -> list[str]:
    """Return a CSV file's trimmed, lowercased column names, reading only its header."""
    file_system, path = resolve_uri(uri)
    with file_system.open_input_stream(path) as stream:
        lines = io.TextIOWrapper(
            stream, encoding="utf-8-sig", errors="replace", newline=""
        )
        try:
            header = next(filter(None, csv.reader(lines)), [])
        except csv.Error:
            header = []
    return [name.strip().lower() for name in header]


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it.

    Arrow uses ``s3`` rather than ``s3a`` or ``s3n``, and needs non-ASCII text percent-encoded.
    """
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
