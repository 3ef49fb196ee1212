"""Bounded-size sketches for approximate frequency and membership queries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from recordflow.functions.columns import column

# The error of a frequent-items sketch with m counters is at most this factor times row count / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256

_WORDS_PER_BLOCK = 8
_BITS_PER_WORD = 64


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Find each column's values with a frequency of at least ``1 / inverse_support``, in one pass.

    Returns ``field_name``, ``field_value`` and ``estimate``, with no false negatives. Estimates
    never undercount, and overcount by at most half the threshold, which also bounds how rare a
    returned value can be. Only sketches are shuffled, and they are merged in two stages.
    """
    num_counters = math.ceil(2 * inverse_support * _FREQUENT_ITEMS_ERROR)

    def sketch_agg(function_name: str, values: Column, name: str) -> Column:
        return call_function(function_name, values, lit(num_counters)).alias(name)

    merged = (
        df.withColumn("_task", pmod(spark_partition_id(), lit(_MERGE_TASKS)))
        .groupBy("_task")
        .agg(
            count("*").alias("_rows"),
            *(
                sketch_agg("approx_top_k_accumulate", column(n).cast("string"), n)
                for n in columns
            ),
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(lit(True))
        .agg(
            F.sum("_rows").alias("_rows"),
            *(
                sketch_agg("approx_top_k_combine", column(name), name)
                for name in columns
            ),
        )
    )
    k = lit(2 * inverse_support + 1)
    top_k = {
        name: call_function("approx_top_k_estimate", column(name), k)
        for name in columns
    }
    return (
        merged.withColumns(top_k)
        .unpivot(["_rows"], [column(name) for name in columns], "field_name", "_top")
        .select("_rows", "field_name", inline("_top").alias("field_value", "estimate"))
        .filter(col("field_value").isNotNull())
        .filter(col("estimate") * inverse_support >= col("_rows"))
        .drop("_rows")
    )


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column(key)), lit(num_blocks))


def _bits(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word in its block."""
    key_hash = xxhash64(column(key), lit(1))
    positions = (
        shiftright(key_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    return {
        f"word_{word}": call_function("shiftleft", one, pos.cast("int"))
        for word, pos in enumerate(positions)
    }


def build_split_block_bloom_filter(
    df: DataFrame, key: str, bits_per_key: int = 16
) -> DataFrame:
    """Build a split-block Bloom filter of the keys, as a table with one row per 512-bit block.

    The table is built and probed in parallel and never has to fit on one machine. At 16 bits
    per key, the false positive rate is about 0.1%.
    """
    (num_keys,) = df.agg(approx_count_distinct(column(key))).first()
    num_blocks = 1 + num_keys * bits_per_key // (_WORDS_PER_BLOCK * _BITS_PER_WORD)
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(
        lit(num_blocks).cast("long").alias("blocks"),
        *(bit_or(mask).alias(word) for word, mask in _bits(key).items()),
    )


def find_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in ``bloom_filter``.

    Expects one row per key in ``df`` and a filter from :func:`build_split_block_bloom_filter`.
    """
    (num_blocks,) = bloom_filter.select("blocks").first() or (1,)
    all_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key).items())
    )
    probed = df.withColumn("block", _block(key, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return probed.filter(~coalesce(all_set, lit(False))).select(
        *map(column, df.columns)
    )
