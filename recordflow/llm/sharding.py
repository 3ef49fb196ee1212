"""Stratified sharding that preserves the corpus's source mix by proportional interleaving.

Each source's rows are shuffled and given evenly spaced fractional ranks between 0 and 1. Sorted by
that rank, every contiguous range holds each source in proportion, so it can be split anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, struct, when, xxhash64

from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.rows import merge_result_columns, materialize_with_row_ids
from recordflow.operators.joins import lookup_join
from recordflow.operators.ordering import with_row_index
from recordflow.workspace import materialize


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one, and the order depends only on ``seed``, ids and sources.
    Null is treated as its own source. Rows with the same source and id, including nulls, get
    separate slots in arbitrary relative order. With fewer rows than shards, the last shards are
    empty. Text is ignored, and output columns replace same-named input columns.

    Both rankings are range-partitioned sorts of narrow rows, so a large source spans many tasks.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    row_id_col = unused_column_name(docs, "row")
    assignment_col = unused_column_name(docs, "place")
    indexed_docs = materialize_with_row_ids(docs, "shard-rows", row_id_col)
    row_keys = indexed_docs.select(column(source), column(key), row_id_col).toDF(
        "source", "id", "row"
    )
    assignments = _split_into_shards(
        _interleave_sources(row_keys, seed), indexed_docs.count(), shards
    ).toDF(row_id_col, assignment_col)
    results = {name: col(assignment_col)[name] for name in ("shard", "slot")}
    return indexed_docs.join(assignments, row_id_col).select(
        *merge_result_columns(docs, results)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names following slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _interleave_sources(row_keys: DataFrame, seed: int) -> DataFrame:
    """Assign each ``row`` a global ``position``, ordered by fractional rank within its source."""
    shuffle_key = xxhash64(lit(seed), "id")
    shuffled = with_row_index(
        row_keys, ["source", shuffle_key, "id", "row"], "shuffled"
    )
    # Wrap the source in a struct to make the join key null-safe.
    shuffled = shuffled.select("row", "shuffled", struct("source").alias("stratum"))
    strata = shuffled.groupBy("stratum").agg(
        F.min("shuffled").alias("first"), count(lit(1)).alias("size")
    )
    fractional_rank = (col("shuffled") - col("first") + 0.5) / col("size")
    ranked = lookup_join(
        shuffled, materialize(strata, "strata"), "stratum", spread_by="row"
    )
    ranked = ranked.select("row", "shuffled", fractional_rank.alias("fraction"))
    return with_row_index(ranked, ["fraction", "shuffled"], "position")


def _split_into_shards(ordered: DataFrame, row_count: int, shards: int) -> DataFrame:
    """Split positions into equal ranges; the first shards each take one row of the remainder."""
    base_size, remainder = divmod(row_count, shards)
    position = col("position")
    in_larger_shard = position < remainder * (base_size + 1)
    offset = when(in_larger_shard, position).otherwise(position - remainder)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    shard = call_function("div", offset, shard_size).cast("int")
    return ordered.select(
        "row", struct(shard.alias("shard"), (offset % shard_size).alias("slot"))
    )
