"""Approximate queries over a directory of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.estimates import loans
from recordflow.operators.sketches import build_split_block_bloom_filter
from recordflow.plans.inputs import read_customers, read_loan_facts, read_loans
from recordflow.sinks.warehouse import Warehouse


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers and titles per month, year and overall from stored HLL sketches.

    Sketches use at most 32 KB per month and can be merged for any range of months without
    rescanning the loans. The error is typically within 2%.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.save(
        loans.SKETCHES_TABLE, loans.monthly_sketches(read_loan_facts(spark, data_dir))
    )
    return loans.merge_monthly_sketches(warehouse.load(loans.SKETCHES_TABLE))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of loan duration per title.

    Each estimate is an observed duration, with a rank error within 0.1% of the title's loan count.
    """
    return loans.estimate_duration_quantiles(read_loan_facts(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters such as placeholder ids, institutional borrowers and best sellers.

    Includes every value that occurs in at least 1 in 2,000 loans and at least ten loans in total.
    These hot keys distort averages and cause join skew.
    """
    return loans.find_heavy_hitters(read_loan_facts(spark, data_dir))


def approx_unknown_customer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown customers in loan deliveries using a stored Bloom filter of known ids.

    The filter uses two bytes per customer and contains no names. Known customers are never
    returned. False positives hide about 0.1% of unknown customers.
    """
    warehouse = Warehouse.scratch(spark)
    bloom_filter = build_split_block_bloom_filter(
        read_customers(spark, data_dir), "customer_pk"
    )
    warehouse.save(loans.DIGEST_TABLE, bloom_filter)
    deliveries = read_loans(spark, data_dir, "loan_deliveries")
    return loans.screen_unknown_customers(
        deliveries, warehouse.load(loans.DIGEST_TABLE)
    )
