"""Exact co-occurrence counts for frequent item pairs across baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from recordflow.operators.joins import lookup_join
from recordflow.operators.sizing import materialize_unless_small
from recordflow.session import get_shuffle_partitions
from recordflow.workspace import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, size_threshold: int = 512
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_support`` baskets, with ``count``.

    ``basket_items`` is a materialized table of distinct ``basket`` and integer ``item`` rows.

    Baskets with up to ``size_threshold`` items are counted directly, at a bounded cost per row.
    Larger baskets, which may contain the whole catalogue, are not exploded into pairs. They are
    only checked for candidate pairs that could reach ``min_support``, so the counts remain exact.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize_unless_small(
        basket_sizes.filter(col("size") > size_threshold)
    )
    small_df = lookup_join(basket_items, large_baskets, "basket", "left_anti")
    large_df = materialize(
        lookup_join(basket_items, large_baskets, "basket", "inner"), "large-baskets"
    )
    large_basket_counts = large_df.groupBy("item").agg(count("*").alias("large"))

    # Attach each item's large-basket count as an upper bound on the support those baskets can add.
    small_basket_pairs = _small_basket_pairs(
        lookup_join(small_df, large_basket_counts, "item").fillna(0, ["large"])
    )
    candidates = (
        small_basket_pairs.unionByName(
            _large_basket_candidate_pairs(large_df, min_support)
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("count").alias("count"), F.max("at_most_large").alias("at_most_large")
        )
        .filter(col("count") + col("at_most_large") >= min_support)
    )
    candidates = materialize(candidates.drop("at_most_large"), "candidate-pairs")

    def select_large_basket_items(item_alias: str) -> DataFrame:
        return large_df.select("basket", col("item").alias(item_alias))

    matched_a = lookup_join(
        candidates,
        select_large_basket_items("item_a"),
        "item_a",
        "inner",
        lookup_repeats=True,
    )
    matched_both = lookup_join(
        matched_a,
        select_large_basket_items("item_b"),
        ["basket", "item_b"],
        "left_semi",
    )
    return (
        candidates.unionByName(
            matched_both.select(*_PAIR_COLUMNS, lit(1).alias("count"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_support)
    )


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    baskets = (
        basket_items.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket"
        )
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "large"))).alias("items"))
    )
    subsequent_items = F.slice("items", col("place") + 2, size("items"))
    return (
        baskets.select("items", posexplode("items").alias("place", "a"))
        .select("a", explode(subsequent_items).alias("b"))
        .select(
            col("a.item").alias("item_a"),
            col("b.item").alias("item_b"),
            lit(1).alias("count"),
            least("a.large", "b.large").alias("at_most_large"),
        )
    )


def _large_basket_candidate_pairs(
    basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Generate candidate pairs that could reach ``min_support`` from large baskets alone.

    Uses prefix filtering (Bayardo et al., 2007): both items of such a pair appear in at least
    ``min_support - 1`` baskets ranked larger than their smallest shared basket. Only rows that meet
    this condition generate candidates, so the largest baskets never do.
    """
    item_window = Window.partitionBy("item")
    size_rank = row_number().over(item_window.orderBy(desc("size"), "basket"))
    prefixes = basket_items.withColumns(
        {"place": size_rank, "large": count("*").over(item_window)}
    ).filter(col("place") >= min_support)
    left, right = (
        prefixes.select("basket", "item", "large").toDF(
            "basket", f"item_{side}", f"large_{side}"
        )
        for side in "ab"
    )
    return (
        lookup_join(left, right, "basket", "inner", lookup_repeats=True)
        .filter(col("item_a") < col("item_b"))
        .withColumns({"count": lit(0), "at_most_large": least("large_a", "large_b")})
        .select(*_PAIR_COLUMNS, "count", "at_most_large")
    )
