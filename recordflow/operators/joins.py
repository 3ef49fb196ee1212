"""Join operators that handle data skew.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Most joins here have an aggregate on one side (rows joined to their own counts, or loans to one name
per customer), so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from recordflow.functions.columns import (
    ColumnOrName,
    all_not_null,
    column,
    unused_column_name,
)
from recordflow.operators.sizing import fits_broadcast
from recordflow.session import get_shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Sampling for hot keys only affects partitioning; it never changes the join result.
_PROBE_FRACTION = 0.01
_MIN_PROBE_HITS = 5


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed join keys, grouped by the number of salt buckets they need."""

    keys: Sequence[ColumnOrName]
    hashes_by_ways: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> HotKeys | None:
        """Sample ``df`` for keys exceeding half an average partition; return ``None`` if none do.

        The number of hot keys is at most twice the number of shuffle partitions.
        """
        max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
        counts = (
            df.select(xxhash64(*map(column, keys)).alias("hash"))
            .sample(fraction=_PROBE_FRACTION, seed=1)
            .rollup("hash")
            .count()
            .filter(F.col("count") > _MIN_PROBE_HITS)
            .orderBy(desc("count"), asc_nulls_first("hash"))
            .take(1 + max_hot_keys)
        )
        hashes_by_salt_count = defaultdict(list)
        for key_hash, sample_count in counts[1:]:
            skew_ratio = sample_count * max_hot_keys / counts[0]["count"]
            if skew_ratio > 1:
                hashes_by_salt_count[2 ** math.ceil(math.log2(2 * skew_ratio))].append(
                    key_hash
                )
        return cls(keys, dict(hashes_by_salt_count)) if hashes_by_salt_count else None

    def ways(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        key_hash = xxhash64(*map(column, self.keys))
        salt_counts = (
            when(key_hash.isin(hashes), count)
            for count, hashes in self.hashes_by_ways.items()
        )
        return coalesce(*salt_counts, lit(1))

    def scatter(self, df: DataFrame, salt_col: str, by: str | None = None) -> DataFrame:
        """Add a retry-stable salt from the hash of ``by`` or, by default, the partition ID."""
        salt_source = spark_partition_id() if by is None else xxhash64(column(by))
        return df.withColumn(salt_col, pmod(salt_source, self.ways()).cast("int"))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(salt_col, explode(sequence(lit(0), self.ways() - 1)))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    lookup_repeats: bool = False,
    probe: DataFrame | None = None,
    spread_by: str | None = None,
    broadcast_rows: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` on shared key names, preserving column order.

    The lookup is broadcast if it fits the session's threshold. If only ``df`` fits, as a
    micro-batch might, the lookup is pre-filtered with a semi-join before any shuffle. If neither
    fits, the join keys of ``df`` are eagerly sampled for hot keys, which are then salted.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with all its keys as ``probe``.
    Set ``lookup_repeats`` if the lookup may also be skewed; its hot keys are then salted in the
    same way. ``spread_by`` names a column that distinguishes rows within a key, such as a row
    number, so that salts are evenly distributed regardless of input partitioning.

    Disable ``broadcast_rows`` for highly compressible data whose file size does not reflect its row
    count. ``df`` is then never broadcast, regardless of Spark's size estimate.

    ``tasks`` sets the partition count of a shuffle join. Otherwise, Spark coalesces partitions
    based only on their compressed size.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    lookup_cols = [name for name in lookup.columns if name not in keys]
    is_filter_join = how in ("left_semi", "left_anti")
    if is_filter_join:
        lookup, lookup_cols = lookup.select(*map(column, keys)), []
    output_cols = [column(name) for name in df.columns + lookup_cols]
    if fits_broadcast(lookup):
        # Without the hint, Spark may estimate the size differently and plan an unsalted shuffle.
        return df.join(broadcast(lookup), keys, how).select(*output_cols)

    key_cols = _cast_keys_to_common_type(df, lookup, keys)
    lookup = lookup.filter(all_not_null(keys))
    probe = df if probe is None else probe
    df_hot_keys = lookup_hot_keys = None
    if broadcast_rows and fits_broadcast(probe):
        # Deduplicate first: repeated keys compress so well that a small file may hold millions.
        distinct_keys = probe.select(*map(column, keys)).distinct()
        lookup = lookup.join(broadcast(distinct_keys), keys, "left_semi")
    else:
        df_hot_keys = HotKeys.find(probe, key_cols)
    if lookup_repeats and is_filter_join:
        lookup = lookup.distinct()
    elif lookup_repeats:
        lookup_hot_keys = HotKeys.find(lookup, key_cols)
    if df_hot_keys:
        salt_col = unused_column_name(df, "row_salt")
        df = df_hot_keys.scatter(df, salt_col, spread_by)
        lookup = df_hot_keys.replicate(lookup, salt_col)
        keys = [*keys, salt_col]
    if tasks:
        df, lookup = (
            side.repartition(tasks, *map(column, keys)) for side in (df, lookup)
        )
    if not broadcast_rows:
        df = df.hint("merge")
    return _join_salted_lookup(df, lookup, keys, how, lookup_hot_keys).select(
        *output_cols
    )


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each lookup on its mapping key. Each lookup should have few rows per key value."""
    joined = df
    for key, lookup in lookups.items():
        joined = lookup_join(joined, lookup, key, probe=df)
    return joined


def _cast_keys_to_common_type(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast join keys to a common type, since salting needs equal values to hash identically."""
    key_cols = [column(key) for key in keys]
    union_df = df.select(*key_cols).union(lookup.select(*key_cols))
    return [col.cast(field.dataType) for col, field in zip(key_cols, union_df.schema)]


def _join_salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    lookup_hot_keys: HotKeys | None,
) -> DataFrame:
    if not lookup_hot_keys:
        return df.join(lookup, keys, how)

    df = lookup_hot_keys.replicate(df, "_lookup_salt")
    lookup = lookup_hot_keys.scatter(lookup, "_lookup_salt").withColumn(
        "_found", lit(True)
    )
    joined = df.join(lookup, [*keys, "_lookup_salt"], how)
    # A hot lookup key matches in at least one salt bucket, so drop its unmatched replicas.
    is_replica = (lookup_hot_keys.ways() > 1) & all_not_null(keys)
    return joined.filter(F.col("_found") | ~is_replica)


def left_join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a shared column name. Duplicate keys on the right produce one row per match."""
    return lookup_join(left, right, key, lookup_repeats=True)


def left_join_keys(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Left join on differently named keys, keeping both; ``right_on`` is null without a match."""
    return left_join_using(left, right.withColumn(left_on, column(right_on)), left_on)
