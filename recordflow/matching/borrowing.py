"""Compare a card's borrowing behaviour with that of a candidate pool of other cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from recordflow.functions.columns import first_matching_label
from recordflow.models.habits import log_duration_ratio
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.joins import lookup_join, join_lookups
from recordflow.operators.summaries import top_per_group
from recordflow.workspace import materialize

HABIT_LEVELS = {
    "titles": ("far_above_chance", "above_chance", "by_chance", "unknown"),
    "punctuality": ("alike", "unlike", "unknown"),
}

# Title-level rows dominate the cost, so they are keyed by a numeric pool id rather than its name.
_COMPARISON_KEYS = ["card", "pool_no"]


def compare_borrowing(
    comparisons: DataFrame, names: DataFrame, loans: DataFrame
) -> DataFrame:
    """Add a comparison level per feature in ``HABIT_LEVELS``, and the pool's ``likeliest`` card.

    ``titles`` rates the card's title overlap with the pool against the overlap expected by chance
    for a pool with as many titles. ``punctuality`` compares loan durations. The likeliest card
    shares the rarest title with this card; on a tie or with no overlap, the smallest id is used.
    """
    card_titles = (
        drop_null_keys(loans, "book_customer_fk", "title")
        .groupBy(
            col("book_customer_fk").alias("card"), xxhash64("title").alias("title")
        )
        .agg(avg(log_duration_ratio()).alias("keeping"))
    )
    card_titles = materialize(card_titles, "card-titles")
    pools = comparisons.select("pool").distinct()
    pools = materialize(
        pools.withColumn("pool_no", monotonically_increasing_id()), "pools"
    )
    members = lookup_join(
        names.withColumnRenamed("name", "pool"), pools, "pool", "inner"
    )
    members = materialize(members, "pool-members")
    profiled = materialize(
        _with_profiles(comparisons, members, card_titles), "profiled-cards"
    )

    z_score = (col("shared") - col("expected")) / sqrt(col("expected") + 0.1)
    title_levels = {
        "far_above_chance": z_score > 2,
        "above_chance": z_score > 0.5,
        "by_chance": z_score.isNotNull(),
    }
    std_error = sqrt(1 / col("own_titles") + 1 / col("pool_titles")) / 2
    punctuality_levels = {
        "alike": col("gap") < std_error,
        "unlike": col("gap") >= std_error,
    }
    overlaps = _title_overlaps(profiled, members, card_titles)
    return profiled.join(overlaps, _COMPARISON_KEYS, "left").select(
        *comparisons.columns,
        first_matching_label(title_levels, otherwise="unknown").alias("titles"),
        first_matching_label(punctuality_levels, otherwise="unknown").alias(
            "punctuality"
        ),
        coalesce("sharer", "first_other").alias("likeliest"),
    )


def _with_profiles(
    comparisons: DataFrame, members: DataFrame, card_titles: DataFrame
) -> DataFrame:
    """Add card and pool title counts (null if zero) and their ``gap`` in mean log duration ratio.

    ``marks`` is a bitmask combining the :func:`_title_hash_bit` of every title in the pool.
    """
    metrics = {
        "titles": count("*"),
        "timed": count("keeping"),
        "keeping": F.sum("keeping"),
    }
    card_profiles = card_titles.groupBy("card").agg(
        *(value.alias(name) for name, value in metrics.items()),
        bit_or(_title_hash_bit()).alias("marks"),
    )
    card_profiles = materialize(card_profiles.fillna(0), "card-profiles")
    pool_profiles = lookup_join(members, card_profiles, "card").groupBy("pool")
    pool_profiles = pool_profiles.agg(
        struct(*(F.sum(name).alias(name) for name in metrics)).alias("all"),
        bit_or("marks").alias("marks"),
        F.min("pool_no").alias("pool_no"),
    )
    lookups = {
        "card": card_profiles.select("card", struct(*metrics).alias("own")),
        "pool": pool_profiles.join(_two_smallest_cards(members, ["pool"]), "pool"),
    }

    card_stats = col("own")
    other_stats = {
        name: col("all")[name] - when(col("is_member"), card_stats[name]).otherwise(0)
        for name in metrics
    }
    card_mean, other_mean = (
        try_divide(stats["keeping"], stats["timed"])
        for stats in (card_stats, other_stats)
    )
    return join_lookups(comparisons, lookups).select(
        *comparisons.columns,
        "pool_no",
        "marks",
        card_stats["titles"].alias("own_titles"),
        nullif(other_stats["titles"], lit(0)).alias("pool_titles"),
        F.abs(card_mean - other_mean).alias("gap"),
        expr("IF(first = card, second, first)").alias("first_other"),
    )


def _title_overlaps(
    profiled: DataFrame, members: DataFrame, card_titles: DataFrame
) -> DataFrame:
    """Return the ``shared`` and ``expected`` title counts and best ``sharer`` per comparison."""
    titles = materialize(
        _compared_titles(profiled, members, card_titles), "compared-titles"
    )
    borrowers = _two_smallest_cards(titles.filter("holds"), ["pool_no", "title"])
    other_card = expr("IF(first = card, second, first)")
    overlaps = (
        lookup_join(
            titles.filter("may_share"), borrowers, ["pool_no", "title"], "inner"
        )
        .withColumn("sharer", other_card)
        .filter(col("sharer").isNotNull())
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            count("*").alias("shared"),
            F.min(struct("readers", "sharer"))["sharer"].alias("sharer"),
        )
    )
    title_frequency = col("readers") / max(card_titles.count(), 1)
    return (
        titles.filter(col("pool_titles").isNotNull())
        .groupBy(*_COMPARISON_KEYS)
        .agg(F.sum(1 - exp(-col("pool_titles") * title_frequency)).alias("expected"))
        .join(overlaps, _COMPARISON_KEYS, "left")
        .fillna(0, "shared")
    )


def _compared_titles(
    profiled: DataFrame, members: DataFrame, card_titles: DataFrame
) -> DataFrame:
    """Return each card's titles once per pool that it belongs to (``holds``) or is compared with.

    Only comparison rows have ``pool_titles``. ``may_share`` is true if the title's hash bit is set
    in the pool's bitmask.
    """
    compared = profiled.dropna(subset=["own_titles", "pool_titles"])
    memberships = members.select(*_COMPARISON_KEYS, lit(True).alias("holds"))
    card_pools = (
        compared.select(*_COMPARISON_KEYS, "pool_titles", "marks")
        .unionByName(memberships, allowMissingColumns=True)
        .groupBy(*_COMPARISON_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("pool_titles", "marks", "holds")))
    )
    reader_counts = card_titles.groupBy("title").agg(count("*").alias("readers"))
    titles_with_counts = lookup_join(card_titles, reader_counts, "title")
    may_share = (col("marks").bitwiseAND(_title_hash_bit()) != 0).alias("may_share")
    return lookup_join(
        titles_with_counts, card_pools, "card", "inner", probe=card_titles
    ).select(*_COMPARISON_KEYS, "title", "readers", "pool_titles", "holds", may_share)


def _title_hash_bit() -> Column:
    """Map the hashed ``title`` to a single bit of a 64-bit mask."""
    return expr("shiftleft(1L, int(title & 63))")


def _two_smallest_cards(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the two smallest card ids per group as ``first`` and ``second``.

    For any card, one of the two is the smallest other card. Cards must be unique within a group.
    """
    second = F.min(when(col("place") == 2, col("card"))).alias("second")
    smallest = top_per_group(df, keys, [asc("card")], 2)
    return smallest.groupBy(*keys).agg(F.min("card").alias("first"), second)
