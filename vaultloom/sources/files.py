"""File and directory utilities for any file system accessible from the cluster."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoredFile(NamedTuple):
    """A file's fully qualified path, size in bytes and modification time."""

    path: str
    size: int
    modified: int


def hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop FileSystem and Path objects for a URI."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so it resolves identically in every process."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result, for raw I/O in tasks."""
    scheme, host, fs_path = _URI.fullmatch(path).groups("")
    if scheme == "file":
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(fs_path)}"
    )


def children(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return a directory's immediate child paths by name, or an empty dict if it does not exist."""
    fs, fs_path = hadoop_path(spark, directory)
    if not fs.exists(fs_path):
        return {}
    paths = [status.getPath().toString() for status in fs.listStatus(fs_path)]
    return {path.rsplit("/", 1)[-1]: path for path in paths}


def list_data_files(spark: SparkSession, path: str) -> dict[str, StoredFile]:
    """Return the data files Spark would read from a file or directory path, keyed by name."""
    fs, fs_path = hadoop_path(spark, path)
    files = {}
    for status in fs.listStatus(fs_path) if fs.exists(fs_path) else []:
        file_path = status.getPath().toString()
        name = file_path.rsplit("/", 1)[-1]
        if not name.startswith((".", "_")) and status.isFile():
            files[name] = StoredFile(
                file_path, status.getLen(), status.getModificationTime()
            )
    return files


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of a file."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.open(fs_path)) as file:
        return bytes(file.readNBytes(num_bytes))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    return json.loads(read_first_bytes(spark, path, fs.getFileStatus(fs_path).getLen()))


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically by moving a temporary file into place."""
    fs, fs_path = arrow_path(qualify_path(spark, path))
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path) as file:
        file.write(json.dumps(value).encode())
    fs.move(temp_path, fs_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.createNewFile(fs_path)
