"""Fixed-size Bloom filters that prefilter a large table to reduce the shuffle in a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from recordflow.functions.columns import column, unused_column_name
from recordflow.operators.joins import lookup_join
from recordflow.operators.sizing import fits_broadcast

# Above roughly ten million keys the filter saturates and most rows pass. Results are unaffected.
_FILTER_WORDS = 1 << 19


def build_bloom_filter(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Build a blocked Bloom filter of the keys, as a table of at most ``size`` 64-bit words."""
    word_index, mask = _word_index_and_mask(key, size)
    return df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))


def split_by_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches; see :func:`build_bloom_filter`."""
    word_index, mask = _word_index_and_mask(key, size)
    word_col = unused_column_name(df, "word")
    bits_col = unused_column_name(df, "bits")
    bloom_filter = broadcast(bloom_filter.toDF(word_col, bits_col))
    joined = df.join(bloom_filter, word_index == col(word_col), "left")
    might_contain = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return (
        joined.filter(might_contain).drop(word_col, bits_col),
        joined.filter(~might_contain).drop(word_col, bits_col),
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by a Bloom filter of ``keys``. ``key`` must have the same type in both."""
    return split_by_bloom_filter(
        df, key, build_bloom_filter(keys, key, _FILTER_WORDS), _FILTER_WORDS
    )


def bloom_filter_join(df: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Perform a ``left_semi`` or ``left_anti`` join, shuffling only the rows that may match."""
    key = column(on)
    keys = keys.select(key)
    key_types_match = df.select(key).dtypes == keys.dtypes
    if fits_broadcast(keys) or fits_broadcast(df) or not key_types_match:
        return lookup_join(df, keys, on, how, lookup_repeats=True)
    candidates, unmatched = prefilter_by_keys(df, keys, key)
    joined = lookup_join(candidates, keys, on, how, lookup_repeats=True, probe=df)
    return unmatched.unionByName(joined) if how == "left_anti" else joined


def _word_index_and_mask(key: Column, size: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    masks = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return pmod(key_hash, lit(size)), reduce(lambda a, b: a.bitwiseOR(b), masks)
