"""Sort-merge joins that match keys to their prefixes, using only DataFrame functions.

Keys sharing a prefix form a contiguous interval in sort order, and any two such intervals are
nested or disjoint. A sweep over the sorted keys and interval endpoints pushes a prefix onto a stack
at its start and pops it at its end, so at each key the stack holds exactly the matching prefixes.

Both joins take ``prefixes_df`` with a unique ``key`` and a ``value``, and ``queries_df`` with a
``key`` and a ``visitor`` id that distinguishes duplicate keys. None of these columns may be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    lit,
    spark_partition_id,
    struct,
    when,
)

from recordflow.workspace import materialize

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def match_all_prefixes(
    queries_df: DataFrame, prefixes_df: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return each matched ``visitor`` with a ``stack`` of the values of all its matching prefixes.

    Every prefix must have a ``level`` in ``levels``, and nested prefixes must differ in level.
    """
    level_cols = {
        f"level_{n}": when(F.col("level") == n, struct("key", "value")) for n in levels
    }
    endpoints_df = _interval_endpoints(prefixes_df).select(
        "key", *(col.alias(name) for name, col in level_cols.items())
    )
    stack = array_compact(array(*(f"{name}.value" for name in level_cols)))
    return (
        _join_as_of(queries_df, endpoints_df)
        .select("visitor", stack.alias("stack"))
        .filter("size(stack) > 0")
    )


def match_longest_prefix(queries_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return each matched ``visitor`` with the ``value`` of its longest matching prefix.

    Only the top of the stack is tracked, so prefixes can nest to any depth.
    """
    is_push = F.col("value").isNotNull()
    deltas_df = _interval_endpoints(prefixes_df).withColumn(
        "depth", when(is_push, 1).otherwise(-1)
    )
    depths_df = _cumulative_fold(deltas_df, ["key"], F.sum, ["depth"])
    # After a pop, the top of the stack is the most recent push with the same resulting depth.
    pushes_df = depths_df.withColumn(
        "top", when(is_push, struct("depth", "key", "value"))
    )
    stack_tops_df = _cumulative_fold(pushes_df, ["depth", "key"], F.max, ["top"])
    joined_df = _join_as_of(
        queries_df, stack_tops_df.select("key", struct("key", "top.value").alias("top"))
    )
    return joined_df.select("visitor", "top.value").filter("value IS NOT NULL")


def _interval_endpoints(prefixes_df: DataFrame) -> DataFrame:
    """Return a start row and an end row for each prefix interval; end rows have null ``value``."""
    start = F.col("key").cast("binary")
    ends_df = prefixes_df.withColumn(
        "key", concat(start, lit(_UPPER_BOUND_SENTINEL))
    ).drop("value")
    return prefixes_df.withColumn("key", start).unionByName(
        ends_df, allowMissingColumns=True
    )


def _join_as_of(queries_df: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Join each query to the latest endpoint state at or before its key.

    The non-key columns of ``endpoints_df`` must be structs whose first field is the key.
    """
    queries_df = queries_df.select(F.col("key").cast("binary"), "visitor")
    events_df = endpoints_df.unionByName(queries_df, allowMissingColumns=True)
    filled_df = _cumulative_fold(
        events_df, ["key", "visitor"], F.max, endpoints_df.drop("key").columns
    )
    return filled_df.filter("visitor IS NOT NULL")


def _cumulative_fold(
    df: DataFrame,
    sort_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``value_cols`` with its running ``agg_fn``, ordered by ``sort_cols``.

    Each task scans one range partition, seeded with the aggregate of the preceding partitions. The
    partitions are materialized to keep them stable across retries. Only their totals, one row per
    partition, are shuffled to a single task.
    """
    partitioned_df = df.repartitionByRange(*sort_cols).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "sweep")
    totals_df = partitioned_df.groupBy("range").agg(
        *(agg_fn(name).alias(name) for name in value_cols)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds_df = totals_df.withColumns(
        {name: agg_fn(name).over(preceding_window) for name in value_cols}
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(running_window) for name in value_cols})
        .filter("key IS NOT NULL")
        .drop("range")
    )
