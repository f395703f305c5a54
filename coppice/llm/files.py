"""Direct file I/O from Spark tasks, for formats that have no Spark writer.

Supports any Arrow file system, including mounted disks, HDFS, S3, GCS and Azure storage.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from coppice.sources.folders import Folder


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Raise `FileExistsError` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty.")
    return folder.create().uri()


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success, isolating task attempts from each other.

    The temporary file is deleted if the write fails.
    """
    file_system, path = _resolve(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random-access reads. With `mapped`, local files are memory-mapped and paged in on demand."""
    file_system, path = _resolve(uri, mapped)
    return file_system.open_input_file(path)


def _resolve(uri: str, mapped: bool = False) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(use_mmap=mapped), re.sub("^file:(//)?", "", uri)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
