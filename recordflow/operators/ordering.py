"""Global row indexes, ranks and sliding windows that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
)

from recordflow.functions.columns import ColumnOrName, column
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize

# monotonically_increasing_id() stores the per-partition row number in this many low bits.
_ROW_BITS = 33
_ROWS_PER_BLOCK = 10_000


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a zero-based global row index ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized so that retries
    cannot change the boundaries. Only partition row counts are collected, to compute the offsets.
    """
    indexed = df.sort(*map(column, order_by)).withColumn(
        output_col, monotonically_increasing_id()
    )
    indexed = materialize(indexed, "positions")
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return indexed.withColumn(
        output_col, offset + column(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_descending_rank(
    df: DataFrame, value_col: str, key: str, output_col: str
) -> DataFrame:
    """Add a rank: 1 plus the count of greater non-null ``value_col`` values. ``key`` must be unique."""
    indexed = with_row_index(df, [column(value_col).desc(), key], "_position")
    ranks = indexed.groupBy(column(value_col)).agg(
        (F.min("_position") + 1).alias(output_col)
    )
    return lookup_join(indexed.drop("_position"), ranks, value_col)


def with_sliding_window(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    radius: int,
    output_col: str,
    partition_by: Sequence[str] = (),
    block_rows: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add an array of ``value_col`` over each row and up to ``radius`` rows on either side.

    Windows are ordered by ``order_by`` and never cross a ``partition_by`` group. Regardless of
    group size, rows are split into equal blocks. Rows near a boundary are replicated to the
    adjacent block so that every window is fully contained in one block.
    """
    block_rows = max(block_rows, radius)
    position = col("_position")

    def block_id(offset: int):
        return floor(greatest(position + offset, lit(0)) / block_rows)

    window = (
        Window.partitionBy("_block", *partition_by)
        .orderBy(position)
        .rowsBetween(-radius, radius)
    )
    return (
        with_row_index(df, [*partition_by, *order_by], "_position")
        .withColumn("_block", explode(sequence(block_id(-radius), block_id(radius))))
        .withColumn("_around", collect_list(column(value_col)).over(window))
        .filter(col("_block") == block_id(0))
        .select(*map(column, df.columns), col("_around").alias(output_col))
    )


def with_sliding_median(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    radius: int,
    output_col: str,
    block_rows: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the median over :func:`with_sliding_window`, using the lower median for even counts."""
    windowed = with_sliding_window(
        df, order_by, value_col, radius, output_col, block_rows=block_rows
    )
    median_index = ((size(output_col) - 1) / 2).cast("int")
    return windowed.withColumn(output_col, get(sort_array(output_col), median_index))
