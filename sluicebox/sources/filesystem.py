"""File system operations that the DataFrame API does not provide.

Functions that take a session work on any Hadoop file system. Executor tasks have no session, so they open files
through Arrow, which supports mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from contextlib import closing
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", location)


def find_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path in sort order under ``folder`` that matches a glob pattern, or ``None``."""
    filesystem, path = hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = filesystem.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location (scheme and absolute path), as required by executor tasks."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Raise ``OSError`` if ``target`` already exists or the rename fails."""
    filesystem, path = hadoop_path(spark, target)
    if filesystem.exists(path) or not filesystem.rename(
        hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def read_bytes(spark: SparkSession, location: str, limit: int = 2**20) -> bytes:
    """Read up to ``limit`` bytes from the start of a file."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readNBytes(limit))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())


def get_or_record_value(spark: SparkSession, folder: str, name: str, value: str) -> str:
    """Return the value for ``name`` from its marker file in ``folder``. If there is none, record and return ``value``."""
    if marker_path := find_last_path(spark, folder, f"{name}-*"):
        return marker_path.rpartition(f"/{name}-")[2]
    write_text(spark, f"{folder}/{name}-{value}", "")
    return value


def open_file(location: str) -> NativeFile:
    """Open a file for random access from a task. ``location`` must be fully qualified (see ``qualify_path``)."""
    filesystem, path = _resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def create_file(location: str) -> NativeFile:
    """Open a new file for writing from a task. ``location`` must be fully qualified (see ``qualify_path``)."""
    filesystem, path = _resolve_arrow_path(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def _resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", location), safe="/:@"))
