"""Skew-tolerant as-of joins and SCD Type 2 history.

A hot key may hold a third of all events, even within one hour, so no window here spans all of a
key's events. Events are range-partitioned by key and time into evenly sized segments and sorted
within each. A second window, over one row per key and segment, propagates state across segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from recordflow.functions.columns import all_not_null, column
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def _assign_segments(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add the range partition id as ``_segment``, materialized so it is stable across reads."""
    partitioned = events.repartitionByRange(column(key), column(time_col))
    return materialize(
        partitioned.withColumn("_segment", spark_partition_id()), "segments"
    )


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each probe row to the payload of its key's latest change at or before ``time_col``.

    ``order_by`` lists the change time column followed by tie-breakers. The remaining non-key
    columns of ``changes`` are the payload, which is null when there is no such change.
    """
    payload_cols = [
        name for name in changes.columns if name != key and name not in order_by
    ]
    change = struct(*map(column, [*order_by, *payload_cols])).alias("_change")
    timeline = (
        changes.select(column(key), column(order_by[0]).alias(time_col), change)
        .unionByName(
            probes.select(column(key), column(time_col)), allowMissingColumns=True
        )
        .filter(all_not_null([key, time_col]))
        .groupBy(column(key), column(time_col))
        .agg(F.max("_change").alias("_change"))
    )
    events = _assign_segments(timeline, key, time_col)
    segment_window = Window.partitionBy(column(key), "_segment").orderBy(
        column(time_col)
    )
    preceding_window = (
        Window.partitionBy(column(key))
        .orderBy("_segment")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    prior_changes = (
        events.groupBy(column(key), "_segment")
        .agg(F.max("_change").alias("_last"))
        .select(
            column(key),
            "_segment",
            F.max("_last").over(preceding_window).alias("_carried"),
        )
    )
    latest_change = coalesce(F.max("_change").over(segment_window), "_carried")
    resolved = events.join(prior_changes, [key, "_segment"]).withColumn(
        "_change", latest_change
    )
    fields = (col("_change")[name].alias(name) for name in payload_cols)
    lookup = resolved.filter("_change IS NOT NULL").select(
        column(key), column(time_col), *fields
    )
    return lookup_join(probes, lookup, [key, time_col])


def build_scd2_history(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``.

    Expects one non-null ``value_col`` per key and ``time_col``; null times sort first. A new
    version starts whenever the value differs from the previous one.
    """
    segment_window = Window.partitionBy(column(key), "_segment").orderBy(
        column(time_col)
    )
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        _assign_segments(
            observations.select(*map(column, [key, time_col, value_col])), key, time_col
        )
        .withColumn(
            "_repeats",
            column(value_col).eqNullSafe(lag(column(value_col)).over(segment_window)),
        )
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_step": row_number().over(segment_window),
                "_next": lead(column(time_col)).over(segment_window),
                "_steps": count("*").over(full_segment_window),
                "_closing": last(column(value_col)).over(full_segment_window),
            }
        )
    )

    # A segment's first row is not a new version if it repeats the previous segment's last value.
    key_window = Window.partitionBy(column(key))
    is_unchanged = column(value_col).eqNullSafe(
        lag("_closing").over(key_window.orderBy("_segment"))
    )
    skipped = col("_skipped")
    cumulative_versions = F.sum(col("_steps") - skipped).over(
        key_window.orderBy("_segment")
    )
    first_valid_from = when(skipped == 1, col("_next")).otherwise(column(time_col))
    following_window = key_window.orderBy(desc("_segment")).rowsBetween(
        *_PRECEDING_FRAME
    )
    segments = (
        changes.filter(col("_step") == 1)
        .withColumn("_skipped", is_unchanged.cast("int"))
        .select(
            column(key),
            "_segment",
            skipped,
            (cumulative_versions - col("_steps")).alias("_offset"),
            F.min(first_valid_from).over(following_window).alias("_next_start"),
        )
    )
    return (
        changes.join(segments, [key, "_segment"])
        .filter(col("_step") > skipped)
        .select(
            column(key),
            (col("_offset") + col("_step")).alias("version_no"),
            column(value_col),
            column(time_col).alias("valid_from"),
            coalesce("_next", "_next_start").alias("valid_to"),
        )
    )
