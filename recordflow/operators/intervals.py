"""Operators for overlapping date intervals.

Intervals are pre-aggregated to one row per key and day, so each window partition is bounded by the
number of calendar days, regardless of how many intervals the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from recordflow.functions.columns import column


def compute_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return each key's maximum overlap (``peak``) and the first day it occurs (``peak_day``).

    Intervals are half-open, ``[start, end)``, and a null end is unbounded. Keys whose intervals
    cover no days are omitted.
    """
    deltas = stack(lit(2), column(start), lit(1), column(end), lit(-1))
    daily_deltas = (
        intervals.select(column(key), deltas.alias("day", "change"))
        .filter(col("day").isNotNull())
        .groupBy(column(key), "day")
        .agg(F.sum("change").alias("change"))
    )
    key_window = Window.partitionBy(column(key))
    running_counts = daily_deltas.withColumn(
        "level", F.sum("change").over(key_window.orderBy("day"))
    )
    return (
        running_counts.withColumn("peak", F.max("level").over(key_window))
        .filter((col("level") == col("peak")) & (col("peak") > 0))
        .groupBy(column(key), "peak")
        .agg(F.min("day").alias("peak_day"))
    )


def merge_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's intervals that share a day, directly or transitively (gaps and islands).

    Returns one row per key and distinct ``start``, with the merged interval's ``chain_start``,
    ``chain_end`` and number of distinct start dates, ``chain_starts``.
    """
    key_cols = [column(key) for key in keys]
    daily_intervals = intervals.groupBy(*key_cols, column(start)).agg(
        F.max(column(end)).alias("_end")
    )
    ordered_window = Window.partitionBy(*key_cols).orderBy(column(start))
    prev_max_end = F.max("_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = prev_max_end.isNull() | (prev_max_end < column(start))
    chain_window = Window.partitionBy(*key_cols, "chain_start")
    return (
        daily_intervals.withColumn("_opening", when(is_chain_start, column(start)))
        .withColumn("chain_start", F.max("_opening").over(ordered_window))
        .withColumn("chain_end", F.max("_end").over(chain_window))
        .withColumn("chain_starts", count("*").over(chain_window))
        .drop("_end", "_opening")
    )
