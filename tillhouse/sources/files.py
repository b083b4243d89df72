"""Filesystem operations that Spark's readers and writers do not provide, for any Hadoop URI."""

import re
import uuid
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFileStats(NamedTuple):
    files: int
    bytes: int


@lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's ``Path`` class and the session's Hadoop config, cached as lookups are slow."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which resolves the same way in every session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """List files and folders matching a path or glob. Raise ``FileNotFoundError`` if none do."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = [
        escape_glob(status.getPath().toString())
        for status in fs.globStatus(hadoop_path) or ()
    ]
    if not matches:
        raise FileNotFoundError(f"nothing matches {pattern}")
    return matches


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_data_file_stats(spark: SparkSession, folder: str) -> DataFileStats:
    """Return the file count and total size of a Spark output folder, excluding ``_SUCCESS``."""

    def get_stats(path: str) -> DataFileStats:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        return DataFileStats(summary.getFileCount(), summary.getLength())

    totals = get_stats(folder)
    success_marker = f"{folder}/_SUCCESS"
    if not exists(spark, success_marker):
        return totals
    return DataFileStats(
        totals.files - 1, totals.bytes - get_stats(success_marker).bytes
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for the scratch folder created by this process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file and its parent folder. Only one concurrent writer succeeds.

    A file rename can overwrite its target, but a folder rename never replaces a non-empty folder:
    a later writer's staging folder ends up hidden inside it. Reading the file back therefore shows
    which write was committed.
    """
    folder, _, name = path.rpartition("/")
    staging_folder = f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, staging_path = _get_filesystem_and_path(spark, f"{staging_folder}/{name}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.rename(staging_path.getParent(), _get_filesystem_and_path(spark, folder)[1])
    if read_text(spark, path) != text:
        raise FileExistsError(path)
