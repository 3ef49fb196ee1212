"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expm1,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from recordflow.functions.columns import column
from recordflow.operators.summaries import top_per_group

# With this margin, the probability that the prefilter keeps too few rows is below 1e-200.
_OVERSAMPLING_MARGIN = 1000


def _exponential_variate(*seeds: Column) -> Column:
    """Return a unit exponential variate that depends only on ``seeds``."""
    return -log((shiftrightunsigned(xxhash64(*seeds), 11) + 1) / float(1 << 53))


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    Adds ``pick_no`` and ``stratum_rows``. The sample depends only on row values and the seed,
    not on row order or partitioning.

    Each row gets an exponential random sort key, and the rows with the smallest keys are selected.
    Duplicate rows are indistinguishable by value, so they are counted and their first few keys are
    generated as order statistics: with n copies left, the next gap is exponential with rate n.

    The expected fraction of a stratum below any key is known, so only rows with small keys need
    to be sorted. The strata must be a small, fixed set of labels.
    """
    cols = [column(name) for name in df.columns]
    copies = col("_copies")
    fingerprint = col("_fingerprint")
    distinct_df = df.groupBy(*cols).agg(
        count("*").alias("_copies"),
        xxhash64(lit(seed), *cols, *(c.isNull() for c in cols)).alias("_fingerprint"),
    )
    stratum_sizes = distinct_df.groupBy(column(stratum_col)).agg(
        F.sum(copies).alias("stratum_rows")
    )

    def sample_gap(copy_index: Column) -> Column:
        return _exponential_variate(fingerprint, copy_index.cast("long")) / (
            copies - copy_index
        )

    min_sort_key = sample_gap(lit(0))
    expected_rank = -expm1(-min_sort_key) * col("stratum_rows")
    # Safe to broadcast: there is only one row per stratum.
    with_sizes = distinct_df.join(broadcast(stratum_sizes), stratum_col)
    prefiltered = with_sizes.filter(expected_rank < 4 * size + _OVERSAMPLING_MARGIN)
    candidates = top_per_group(
        prefiltered, [stratum_col], [min_sort_key, *cols], size, "_contender"
    )
    copy_window = Window.partitionBy(column(stratum_col), "_contender").orderBy("_copy")
    exploded = candidates.withColumn(
        "_copy", explode(sequence(lit(0), least(copies, lit(size)) - 1))
    ).withColumn("_time", F.sum(sample_gap(col("_copy"))).over(copy_window))
    sampled = top_per_group(
        exploded, [stratum_col], [col("_time"), *cols], size, "pick_no"
    )
    other_cols = [column(name) for name in df.columns if name != stratum_col]
    return sampled.select(column(stratum_col), "pick_no", "stratum_rows", *other_cols)
