"""Incremental maintenance of the staged loans and the derived customer summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordflow.incremental.merging import (
    get_loans_without_key,
    get_newer_versions,
    with_baseline_version,
)
from recordflow.plans import keyed
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.deliveries import DayRange
from recordflow.sources.schemas import VERSION_ORDER
from recordflow.workspace import temporary_table

LOANS = "books_ideal"
QUARANTINE_TABLE = "set_aside"
CUSTOMERS = "customers"
LOAN_DATES_TABLE = "loan_dates_by_customer"
SUMMARY_TABLE = "books_per_customer"

_DATE_COLUMNS = ("book_checkout_date", "book_returned_date")


class LoanTables:
    """Loan tables in ``folder``, maintained by upserting the latest delivered version of each ID.

    If created with customer data, the per-customer summary is maintained too. Runs are idempotent
    and may cover overlapping days or be applied out of order. Each run reads only the key ranges
    of its delivered loans and affected customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableGroup(spark, folder)

    def create(
        self, raw_loans: DataFrame, raw_customers: DataFrame | None = None
    ) -> None:
        """Initialize the tables from the full extracts, unless already created."""
        if self.tables.exists(LOANS):
            return
        with self.tables.commit():
            self.tables.create(
                LOANS, with_baseline_version(keyed.typed_loans(raw_loans)), "book_pk"
            )
            if raw_customers is not None:
                customers = keyed.typed_customers(raw_customers)
                self.tables.replace_keys(CUSTOMERS, customers, "customer_pk")
                self._summarise(
                    _loan_date_deltas(self.tables.read(LOANS), 1), affected=None
                )

    def apply(self, deliveries: DataFrame, day_range: DayRange) -> None:
        """Upsert the rows received in ``day_range``, quarantining those without a valid ID."""
        self.tables.require(LOANS)
        batch = day_range.received(deliveries)
        with self.tables.commit():
            self.tables.replace_keys(
                QUARANTINE_TABLE, get_loans_without_key(batch), "row_id"
            )
            versions = keyed.typed_loans(batch, keep=VERSION_ORDER)
            newer_versions = get_newer_versions(
                versions, self.tables.read(LOANS, versions), "book_pk"
            )
            if not self.tables.exists(SUMMARY_TABLE):
                self.tables.replace_keys(LOANS, newer_versions, "book_pk")
                return
            with temporary_table(newer_versions, "newer-loans") as upserts:
                self._follow(self.tables.read(LOANS, upserts), upserts)
                self.tables.replace_keys(LOANS, upserts, "book_pk")

    def loans(self) -> DataFrame:
        """Return the current loans with their delivery ``row_id``, which is null for extract rows."""
        return self.tables.read(LOANS).select(*keyed.TYPED_FIELDS, "row_id")

    def summary(self) -> DataFrame:
        return self.tables.read(SUMMARY_TABLE)

    def _follow(self, replaced_loans: DataFrame, upserts: DataFrame) -> None:
        """Update the customer summary by subtracting ``replaced_loans`` and adding ``upserts``."""
        deltas = _loan_date_deltas(replaced_loans, -1).unionByName(
            _loan_date_deltas(upserts, 1)
        )
        with temporary_table(deltas, "date-changes") as deltas:
            self._summarise(deltas, affected=deltas)

    def _summarise(self, deltas: DataFrame, affected: DataFrame | None) -> None:
        """Apply ``deltas`` and recompute the summary for ``affected`` customers (all if ``None``).

        A replaced loan may have supplied a customer's first or last date, and a min or max cannot
        be retracted using the summary alone. Loan counts are therefore also stored per customer,
        checkout date and return date.
        """
        self.tables.add_counts(LOAN_DATES_TABLE, deltas, "customer_pk", "loans")
        totals = self.tables.read_around(LOAN_DATES_TABLE, affected).groupBy(
            "customer_pk"
        )
        totals = totals.agg(
            F.sum("loans").alias("loan_count"),
            F.min("book_checkout_date").alias("first_checkout_date"),
            F.max("book_returned_date").alias("last_return_date"),
        )
        summary = keyed.join_names_to_totals(
            totals, self.tables.read(CUSTOMERS, affected)
        )
        self.tables.replace_keys(SUMMARY_TABLE, summary, "customer_pk", affected)


def _loan_date_deltas(loans: DataFrame, sign: int) -> DataFrame:
    """Return the customer key, dates and a count delta of ``sign`` for each loan with a customer."""
    customer_key = col("book_customer_fk")
    delta = lit(sign).cast("long").alias("loans")
    return loans.filter(customer_key.isNotNull()).select(
        customer_key.alias("customer_pk"), *_DATE_COLUMNS, delta
    )
