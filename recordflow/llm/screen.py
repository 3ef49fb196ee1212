"""Filter wide document rows by key, using Bloom filters to shuffle only the candidate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.rows import identity
from recordflow.operators.joins import lookup_join
from recordflow.operators.screening import build_bloom_filter, split_by_bloom_filter
from recordflow.workspace import materialize

SCREEN_WORDS = 1 << 20


class BlockedBloomFilter:
    """A blocked Bloom filter of keys, stored as a table of at most ``SCREEN_WORDS`` 64-bit words.

    The size limit makes it safe to broadcast. The filter only routes rows: beyond about ten million
    keys, more false positives reach the downstream exact join, but results are unaffected.
    """

    def __init__(self, df: DataFrame, key: Column):
        self._words = materialize(build_bloom_filter(df, key, SCREEN_WORDS), "screen")

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches on ``key`` and definite non-matches."""
        return split_by_bloom_filter(df, key, self._words, SCREEN_WORDS)


def filter_by_keys(docs: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not null and occurs in ``target_keys``.

    The Bloom filter's false positives are identified from the keys alone and used to build a second
    filter. Only rows that pass both filters are ambiguous and need to be shuffled.
    """
    key_expr = column(key)
    keys = target_keys.select(
        key_expr.cast(docs.schema[key].dataType).alias(key)
    ).distinct()
    candidates, _ = BlockedBloomFilter(keys, key_expr).split(docs, key_expr)
    false_positives = (
        candidates.select(key_expr).distinct().join(keys, key, "left_anti")
    )
    ambiguous, confirmed = BlockedBloomFilter(false_positives, key_expr).split(
        candidates, key_expr
    )
    return confirmed.union(
        lookup_join(ambiguous, keys, key, "left_semi", probe=docs.select(key_expr))
    )


def select_kept_documents(
    docs: DataFrame, verdicts: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row of ``docs`` for each ``identity`` that ``verdicts`` marks as ``kept``.

    ``verdicts`` has one row per row of ``docs``. Ties on id and text are broken arbitrarily.
    """
    dropped_id_filter = BlockedBloomFilter(
        verdicts.filter(~col("kept")), col("identity.id")
    )
    candidates, unaffected = dropped_id_filter.split(docs, column(key))
    kept_verdicts, _ = dropped_id_filter.split(
        verdicts.filter("kept"), col("identity.id")
    )
    identity_col = unused_column_name(docs, "identity")
    deduplicated = (
        candidates.withColumn(identity_col, identity(key, text))
        .dropDuplicates([identity_col])
        .join(
            kept_verdicts.select(col("identity").alias(identity_col)),
            identity_col,
            "left_semi",
        )
    )
    return unaffected.union(deduplicated.drop(identity_col))
