"""Streaming upsert job for the customer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.functions.numbers import exact_integer
from recordflow.functions.text import is_missing
from recordflow.incremental.merging import upsert_latest, with_baseline_version
from recordflow.plans.keyed import typed_customers
from recordflow.sources.schemas import CUSTOMER_KEY, TABLE_SCHEMAS, VERSION_ORDER
from recordflow.streaming.feed_job import FeedJobWithCustomers

CUSTOMERS = "customers"
REJECTED_TABLE = "rejected"


class CustomerUpsertFeed(FeedJobWithCustomers):
    """Upserts the latest delivered record for each customer ID into the customer table.

    The table is seeded from the full extract. Rows lacking a valid ID or a name go to ``rejected``.
    """

    feed_schema = TABLE_SCHEMAS["customer_deliveries"]

    def store(self, batch_df: DataFrame) -> None:
        if not self.tables.exists(CUSTOMERS):
            self.tables.replace_keys(
                CUSTOMERS, with_baseline_version(self.customers), "customer_pk"
            )
        is_invalid = exact_integer(CUSTOMER_KEY).isNull() | is_missing("customer_name")
        self.tables.append(REJECTED_TABLE, batch_df.filter(is_invalid))
        updates_df = typed_customers(batch_df, keep=VERSION_ORDER).dropna(
            subset=["customer_name"]
        )
        upsert_latest(self.tables, CUSTOMERS, updates_df, "customer_pk")

    def result(self) -> DataFrame:
        """Return the customers; ``row_id`` identifies the latest delivery, null for extract rows."""
        return self.tables.read(CUSTOMERS).drop("exported_at")
