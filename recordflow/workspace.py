"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything written here outlives the loss of an executor. One application's folders lie together
under ``<spark.checkpoint.dir>/recordflow/<application id>``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from recordflow import filesystem
from recordflow.errors import RecordflowError
from recordflow.session import is_local_mode

_open_scopes: list[list[str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RecordflowError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new, uniquely named folder inside the shared folder."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_shared_folder(spark)}/recordflow/{app_id}/{label}-{uuid.uuid4().hex}"
    if _open_scopes:
        _open_scopes[-1].append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return that table.

    This truncates the lineage like ``checkpoint()``, but the result also supports column pruning
    and has size statistics, which the optimizer uses to choose broadcast joins.
    """
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession, label))


def materialize_if_nonempty(rows: DataFrame, label: str) -> DataFrame | None:
    """Like :func:`materialize`, but return ``None`` if empty. Rows are counted during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, count(lit(1)).alias("rows")), label
    )
    return materialized if observation.get["rows"] else None


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but yield the table and delete it when the block exits."""
    path = new_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_reload(rows, path)
    finally:
        _remove_scratch(rows.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this process creates inside the block and delete them on exit.

    DataFrames built in the block may read those folders, so they must be consumed before it exits.
    The scope covers all threads of the process.
    """
    scratch_paths: list[str] = []
    _open_scopes.append(scratch_paths)
    try:
        yield
    finally:
        _open_scopes.pop()
        for path in scratch_paths:
            _remove_scratch(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_scratch_folder` allocated for this run."""
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.delete(hadoop_path, True)
