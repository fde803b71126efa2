"""Helpers for listing paths and creating marker files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, independent of the working directory and default file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains_any_file(spark: SparkSession, directory: str, uris: Iterable[str]) -> bool:
    """Return whether any of `uris`, as listed by `DataFrame.inputFiles`, is under `directory`."""
    fs, hadoop_path = _resolve(spark, directory)
    parent_uri = urlparse(fs.makeQualified(hadoop_path).toUri().toString())
    prefix = f"{unquote(parent_uri.path)}/"
    parsed_uris = map(urlparse, uris)
    return any(
        uri.netloc == parent_uri.netloc and unquote(uri.path).startswith(prefix)
        for uri in parsed_uris
    )


def count_entries(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the entries under `directory` matching a glob pattern, or return 0 if it doesn't exist."""
    return len(_glob(spark, directory, pattern))


def list_entry_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names of the entries under `directory` matching a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, directory, pattern)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def create_temp_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a temporary directory under `parent_dir` that is deleted when the application exits."""
    path = f"{parent_dir.rstrip('/')}/blotter-temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, hadoop_path = _resolve(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
