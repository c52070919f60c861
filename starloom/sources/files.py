"""Questions to the file system that a path belongs to, local or not."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a path where nothing is stored is an error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        raise FileNotFoundError(path)
    return files.getFileStatus(target).isDirectory()


def stored_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files under ``path``: it changes when they do."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(target, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode("utf-8")).hexdigest()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The stored paths that match a glob ``pattern``, in order."""
    target = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return sorted(status.getPath().toString() for status in found or [])
