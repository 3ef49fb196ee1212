"""Tests that salted joins match unsalted joins and distribute hot keys across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from recordflow.operators.joins import (
    HotKeys,
    left_join_keys,
    left_join_using,
    lookup_join,
)
from recordflow.operators.keys import find_duplicate_key_rows
from recordflow.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    make_df,
    physical_plan,
    settings,
    to_tuples,
)


def make_skewed_df(spark, num_rows: int, hot_key: int, id_column: str):
    """Build a DataFrame whose keys are 1/3 ``hot_key``, 1/6 null and otherwise mostly unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, hot_key).when(row_id % 6 != 1, row_id % (num_rows - 50))
    return spark.range(num_rows, numPartitions=8).select(
        row_id.alias(id_column), key.alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_in_lookup", [2, 4])
def test_salted_join_matches_unsalted_join(spark, how, hot_in_lookup):
    df = make_skewed_df(spark, 4000, 2, "row")
    lookup_df = make_skewed_df(spark, 3000, hot_in_lookup, "partner")
    assert HotKeys.find(df, ["key"]) and HotKeys.find(lookup_df.dropna(), ["key"])

    def compute_checksum(result_df):
        row_hash = xxhash64(*sorted(result_df.columns)).cast("decimal(38)")
        return result_df.agg(count("*"), F.sum(row_hash)).first()

    with settings(spark, NO_BROADCAST):
        salted_df = lookup_join(df, lookup_df, "key", how, lookup_repeats=True)
        assert compute_checksum(salted_df) == compute_checksum(
            df.join(lookup_df, "key", how)
        )


def test_hot_key_detection_is_deterministic(spark):
    near_threshold_df = spark.range(6000, numPartitions=4).select(
        (col("id") % 8).alias("key")
    )
    results = [HotKeys.find(near_threshold_df, ["key"]) for _ in range(3)]
    assert results[0] and results == [results[0]] * 3


def test_salt_bucket_count_scales_with_key_frequency(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 30 == 1, -2).otherwise(row_id)
    df = spark.range(300_000).select(key.alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        hot_keys = HotKeys.find(df, ["key"])
    bucket_counts_df = make_df(spark, "key bigint", [(-1,), (-2,), (5,)]).select(
        "key", hot_keys.ways()
    )
    assert dict(to_tuples(bucket_counts_df)) == {-1: 64, -2: 8, 5: 1}


def test_hot_key_is_split_across_partitions(spark):
    df = make_skewed_df(spark, 60_000, 2, "row").repartition(32)
    counts_df = df.groupBy("key").count()
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST | no_aqe_conf):
        joined_df = lookup_join(df, counts_df, "key")
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("count")
        )
        assert max(row[1] for row in partition_stats_df.collect()) < 60_000 / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_lookup_before_shuffle(spark, how):
    batch_df = make_df(
        spark, "row bigint, key bigint", [(1, 2), (2, 4), (3, 4), (4, -1), (5, None)]
    )
    lookup_df = make_skewed_df(spark, 3000, 2, "partner")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(batch_df, lookup_df, "key", how, lookup_repeats=True)
        assert re.search("BroadcastHashJoin.*LeftSemi", physical_plan(joined_df))
        assert to_multiset(joined_df) == to_multiset(
            batch_df.join(lookup_df, "key", how).select(*joined_df.columns)
        )


def test_highly_compressed_input_is_not_broadcast_in_full(spark):
    df = materialize(spark.range(2_000_000).selectExpr("id % 10 AS id"), "repetitive")
    lookup_df = spark.range(500_000).withColumn("double", col("id") * 2)
    limits = {"autoBroadcastJoinThreshold": "1m", "maxBroadcastTableSize": "16m"}
    with settings(spark, {f"spark.sql.{name}": size for name, size in limits.items()}):
        counts_df = lookup_join(df, lookup_df, "id").groupBy("double").count()
        assert to_multiset(counts_df) == to_multiset(
            (2 * key, 200_000) for key in range(10)
        )


def test_shuffle_is_avoided_when_lookup_is_small_at_runtime(spark):
    df = spark.range(200_000).withColumn("key", greatest("id", lit(5)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        duplicates_df = find_duplicate_key_rows(df, "key")
        assert "Exchange hashpartitioning" not in physical_plan(duplicates_df)
        assert duplicates_df.count() == 6


def test_join_side_is_broadcast_only_within_threshold(spark):
    def get_broadcast_sizes(num_rows: int, num_lookup_rows: int) -> list[str]:
        plan = physical_plan(
            lookup_join(spark.range(num_rows), spark.range(num_lookup_rows), "id")
        )
        return re.findall(r"(?s)BroadcastExchange.*?Range \(0, (\d+)", plan)

    assert get_broadcast_sizes(100, 10) == ["10"]
    assert get_broadcast_sizes(100, 10**9) == ["100"]
    assert get_broadcast_sizes(10**7, 10**9) == []


def test_unsalted_join_forces_broadcast(spark):
    joined_df = lookup_join(spark.range(10**7), spark.range(10), "id")
    with settings(spark, NO_BROADCAST):
        assert "BroadcastHashJoin" in physical_plan(joined_df)


def test_left_joins_preserve_column_order_and_fan_out_on_duplicate_keys(spark):
    loans_df = make_df(
        spark, "loan string, card bigint", [("a", 1), ("b", 2), ("c", None)]
    )
    cards_df = make_df(
        spark, "id bigint, name string", [(1, "x"), (1, "y"), (None, "z")]
    )
    assert to_multiset(left_join_keys(loans_df, cards_df, "card", "id")) == to_multiset(
        [
            ("a", 1, 1, "x"),
            ("a", 1, 1, "y"),
            ("b", 2, None, None),
            ("c", None, None, None),
        ]
    )
    assert to_multiset(
        left_join_using(loans_df, cards_df.toDF("card", "name"), "card")
    ) == to_multiset([("a", 1, "x"), ("a", 1, "y"), ("b", 2, None), ("c", None, None)])
