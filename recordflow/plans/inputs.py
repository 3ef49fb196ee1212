"""Readers that apply the keyed or strict rules to the archived extracts, used by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import keyed, strict
from recordflow.sources.schemas import CUSTOMER_HEADERS, LOAN_HEADERS
from recordflow.sources.tables import read_for_parsing, read_table


def read_loans(
    spark: SparkSession, data_dir: str, table: str = "loans_raw"
) -> DataFrame:
    return keyed.typed_loans(read_for_parsing(spark, data_dir, table))


def read_loan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.loan_facts(read_for_parsing(spark, data_dir, "loans_raw"))


def read_customers(
    spark: SparkSession, data_dir: str, table: str = "customers_raw"
) -> DataFrame:
    return keyed.typed_customers(read_table(spark, data_dir, table))


def read_strict_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict.strict_loans(
        read_for_parsing(spark, data_dir, "loans_raw").toDF(*LOAN_HEADERS)
    )


def read_strict_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "customers_raw")
    return strict.strict_customers(raw_df.toDF(*CUSTOMER_HEADERS))
