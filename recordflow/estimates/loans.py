"""Approximate aggregations over ``plans.keyed.loan_facts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from recordflow.functions.dates import month_number, period_labels
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.sketches import find_frequent_values, find_definitely_absent
from recordflow.plans.keyed import completed_loans

SKETCHES_TABLE = "monthly_sketches"
DIGEST_TABLE = "customer_id_digest"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def monthly_sketches(loans: DataFrame) -> DataFrame:
    """Compute loan counts and HyperLogLog sketches of borrowers and titles per checkout month."""
    by_month = drop_null_keys(loans, "book_checkout_date").groupBy(
        trunc("book_checkout_date", "month").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("loan_count"),
        hll_sketch_agg("book_customer_fk", _HLL_PRECISION).alias("borrowers"),
        hll_sketch_agg("title", _HLL_PRECISION).alias("titles"),
    )


def merge_monthly_sketches(
    sketches: DataFrame, periods: Column | None = None
) -> DataFrame:
    """Estimate distinct borrowers and titles per period by merging :func:`monthly_sketches`.

    ``periods`` maps each month to an array of labels, by default its month, its year and ``all``.
    """
    labels = period_labels(month_number("month_start")) if periods is None else periods
    return (
        sketches.withColumn("checkout_period", explode(labels))
        .groupBy("checkout_period")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            hll_sketch_estimate(hll_union_agg("borrowers")).alias("borrower_estimate"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("title_estimate"),
        )
    )


def estimate_duration_quantiles(loans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 loan durations per title, with rank error within 1/``accuracy``."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx("borrow_duration", list(quantiles.values()), accuracy)
    return (
        completed_loans(loans, "title")
        .groupBy("title")
        .agg(
            count("*").alias("loan_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(
    loans: DataFrame, inverse_support: int = 2000, min_loans: int = 10
) -> DataFrame:
    """Find loan ids, customer ids and titles occurring in at least 1/``inverse_support`` of loans."""
    keys_df = loans.select("book_pk", "book_customer_fk", "title").toDF(
        "id", "customer_id", "title"
    )
    heavy_hitters = find_frequent_values(keys_df, keys_df.columns, inverse_support)
    heavy_hitters = heavy_hitters.filter(col("estimate") >= min_loans)
    return heavy_hitters.withColumnRenamed("estimate", "loan_estimate")


def screen_unknown_customers(loans: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the borrowers in ``loans`` that are absent from a Bloom filter of customer ids.

    Known customers are never returned. False positives hide about 0.1% of unknown customers.
    """
    by_borrower = drop_null_keys(loans, "book_customer_fk").groupBy("book_customer_fk")
    return find_definitely_absent(
        by_borrower.agg(count("*").alias("row_count")), "book_customer_fk", bloom_filter
    )
