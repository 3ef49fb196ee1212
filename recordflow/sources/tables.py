"""Readers for a folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.sizing import repartition_if_needed
from recordflow.sources.schemas import TABLE_SCHEMAS

_MIN_REPARTITION_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. The lending tables use explicit schemas to avoid schema inference."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_for_parsing(
    spark: SparkSession, folder: str, name: str, task_bytes: int | None = None
) -> DataFrame:
    """Read a table for per-row parsing, repartitioning so that a small one still uses all cores."""
    df = read_table(spark, folder, name)
    row_index = df.metadataColumn("_metadata")["row_index"]
    return repartition_if_needed(
        df, row_index, min_bytes=_MIN_REPARTITION_BYTES, task_bytes=task_bytes
    )
