"""Size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from recordflow.session import get_setting_bytes
from recordflow.workspace import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, derived from source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_size_bytes(df) <= threshold


def materialize_unless_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup that may be far smaller than its input, unless already broadcastable.

    Spark estimates a filtered aggregate to be as large as its input, and shuffles the other side
    of the join before runtime statistics are available. Materializing exposes the actual size.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, "lookup")


def estimate_task_count(df: DataFrame, task_bytes: int = 16 << 20) -> int:
    """Return a task count for a stored table that uses all cores, at most ``task_bytes`` per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(estimate_size_bytes(df) / task_bytes))


def is_underpartitioned(
    df: DataFrame, min_bytes: int = 0, task_bytes: int | None = None
) -> bool:
    """Return whether a stored table is at least ``min_bytes`` but too small to use half the cores.

    Each task reads up to ``task_bytes``, which defaults to Spark's minimum split size.
    """
    spark = df.sparkSession
    task_bytes = task_bytes or get_setting_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    cores = spark.sparkContext.defaultParallelism
    return min_bytes <= estimate_size_bytes(df) < task_bytes * cores // 2


def repartition_if_needed(
    df: DataFrame,
    *partition_by: Column,
    min_bytes: int = 0,
    task_bytes: int | None = None,
) -> DataFrame:
    """Repartition a stored table across all cores if :func:`is_underpartitioned` is true.

    Compressed text takes far more work per byte than Spark's split size assumes. A table of more
    than a few megabytes per core is returned unchanged, without a shuffle.
    """
    if is_underpartitioned(df, min_bytes, task_bytes):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df
