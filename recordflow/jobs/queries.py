"""Run each batch job on a folder of lending tables, writing outputs to the scratch folder.

For jobs that read CSV, the archived extracts are first exported to CSV. Each query returns the
job's output, read back from the sink. Jobs use the databases configured in the session, falling
back to embedded ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs import curated, star
from recordflow.operators.cleaning import normalize_headers
from recordflow.plans.inputs import (
    read_customers,
    read_loan_facts,
    read_loans,
    read_strict_customers,
    read_strict_loans,
)
from recordflow.sinks.csv_folder import CsvSink
from recordflow.sinks.warehouse import Warehouse
from recordflow.sources.replay import write_csv_extract
from recordflow.sources.schemas import CUSTOMER_HEADERS, LOAN_HEADERS, LOAN_KEY
from recordflow.sources.tables import read_for_parsing, read_table


def _write_loans_csv(spark: SparkSession, data_dir: str) -> str:
    return write_csv_extract(
        read_for_parsing(spark, data_dir, "loans_raw"), LOAN_HEADERS, "loans.csv"
    )


def _write_csv_extracts(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    customers = read_table(spark, data_dir, "customers_raw")
    return _write_loans_csv(spark, data_dir), write_csv_extract(
        customers, CUSTOMER_HEADERS, "customers.csv"
    )


def curated_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated loans table: unique ids, repaired dates, canonical titles, no duplicates.

    The job also saves the original values of every removed or changed row, and an audit log of its
    four stages.
    """
    warehouse = Warehouse.scratch(spark)
    curated.curate_loans(read_loans(spark, data_dir), warehouse)
    return warehouse.load(curated.CURATED_TABLE)


def dashboard_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the loan facts joined to the title and customer dimensions.

    The job also saves a date dimension and validates that joins neither drop nor duplicate loans.
    """
    warehouse = Warehouse.scratch(spark)
    star.save_star_schema(
        read_loan_facts(spark, data_dir), read_customers(spark, data_dir), warehouse
    )
    return star.read_denormalised_facts(warehouse)
