"""Read-only queries for each stage of the two rule sets over a directory of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import keyed
from recordflow.plans.inputs import (
    read_customers,
    read_loans,
    read_strict_customers,
    read_strict_loans,
)


def typed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six typed fields of every loan with a parseable id."""
    return read_loans(spark, data_dir)


def enriched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed loans with allowed and actual durations, and overdue and date-order flags."""
    return keyed.enrich_loans(typed_loans(spark, data_dir))


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer id and name of every customer row with a parseable id."""
    return read_customers(spark, data_dir)


def loans_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, first checkout and last return for each named customer.

    Unmatched loans and missing names are excluded, and a customer listed twice is counted twice.
    """
    return keyed.loans_per_customer(
        typed_loans(spark, data_dir), typed_customers(spark, data_dir)
    )
