"""Helpers for small metadata files on any file system Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``, or nothing if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield paths under ``folder`` that match the glob ``pattern``, keeping the prefix as given."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    for status in fs.globStatus(hadoop_path) or ():
        yield "/".join([folder, *status.getPath().toString().split("/")[-depth:]])


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is, or recursively contains, a file that is not hidden from Spark."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return fs.exists(hadoop_path)
    visible_names = (
        name
        for name in list_child_names(spark, path)
        if name[0] not in "._" or "=" in name
    )
    return any(has_data_files(spark, f"{path}/{name}") for name in visible_names)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a file containing ``text``, or raise ``FileExistsError``."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def file_name(path: str) -> str:
    """Return the last segment of ``path``."""
    return path.rstrip("/").rsplit("/", 1)[-1]
