"""Data profiling for string columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    struct,
    when,
)

from recordflow.functions.columns import column
from recordflow.functions.text import (
    character_count,
    is_missing,
    missing_to_null,
    trim_text,
    value_shape,
)
from recordflow.operators.keys import total
from recordflow.workspace import materialize

_SHAPES_HELD = 10_000


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one ``column_name``, ``value`` row per cell, so one pass covers all columns."""
    return df.unpivot([], [column(name) for name in columns], "column_name", "value")


def unpivot_non_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`unpivot_columns` and drop missing values."""
    return unpivot_columns(df, columns).filter(~is_missing("value"))


def count_raw_values(unpivoted: DataFrame) -> DataFrame:
    """Return the ``row_count`` per column and ``raw_text`` in :func:`unpivot_columns` output."""
    grouped = unpivoted.groupBy("column_name", col("value").alias("raw_text"))
    return grouped.agg(count("*").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's missing and distinct counts, padding, quotes, lengths and mode.

    Values are compared exactly. Each distinct value is evaluated once, weighted by its row count.
    """
    value_counts = (
        unpivot_columns(df, df.columns)
        .groupBy("column_name", missing_to_null("value").alias("value"))
        .count()
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value, weight = col("value"), col("count")
    mode_sort_key = when(value.isNotNull(), struct(-weight, value))
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(weight).alias("row_count"),
            total(when(value.isNull(), weight)).alias("missing_count"),
            count(value).alias("distinct_count"),
            total(when(trim_text(value) != value, weight)).alias("padded_count"),
            total(character_count(value) * weight).alias("quote_total"),
            F.min(length(value)).cast("long").alias("min_length"),
            F.max(length(value)).cast("long").alias("max_length"),
            F.min(mode_sort_key)["value"].alias("top_value"),
            coalesce(F.max(when(value.isNotNull(), weight)), lit(0)).alias("top_count"),
        )
    )


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value patterns, with their row share and minimum value as an example."""
    cells = unpivot_non_missing(df, columns).select(
        "column_name",
        value_shape("value").alias("shape"),
        lit(1).cast("long").alias("row_count"),
        col("value").alias("example"),
    )
    patterns = (
        _aggregate_within_partitions(cells)
        .groupBy("column_name", "shape")
        .agg(F.sum("row_count").alias("row_count"), F.min("example").alias("example"))
    )
    patterns = materialize(patterns, "shapes")
    column_totals = patterns.groupBy("column_name").agg(
        F.sum("row_count").alias("present")
    )
    share = (col("row_count") / col("present")).alias("row_share")
    return patterns.join(broadcast(column_totals), "column_name").select(
        "column_name", "shape", "row_count", share, "example"
    )


def _aggregate_within_partitions(patterns: DataFrame) -> DataFrame:
    """Pre-aggregate patterns within each partition, buffering up to about ``_SHAPES_HELD`` groups.

    Spark uses sort-based aggregation for a string minimum, which would make each task buffer
    every cell it reads.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, buffered = ["column_name", "shape"], []
        for batch in batches:
            groups = pa.Table.from_batches([*buffered, batch]).group_by(
                keys, use_threads=False
            )
            totals = groups.aggregate([("row_count", "sum"), ("example", "min")])
            totals = totals.select([*keys, "row_count_sum", "example_min"])
            buffered = pa.table(totals.columns, schema=batch.schema).to_batches()
            if totals.num_rows >= _SHAPES_HELD:
                yield from buffered
                buffered = []
        yield from buffered

    return patterns.mapInArrow(combine, patterns.schema)
