"""Customer name history (SCD Type 2) and point-in-time name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from recordflow.functions.columns import first_matching_label
from recordflow.incremental.merging import with_baseline_version
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import get_latest_per_key
from recordflow.operators.timeline import as_of_join, build_scd2_history
from recordflow.plans import keyed
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.deliveries import DayRange
from recordflow.sources.schemas import VERSION_ORDER

OBSERVED = "observed_names"
HISTORY = "customer_name_history"


def _extract_name_versions(customer_deliveries: DataFrame) -> DataFrame:
    customers = keyed.typed_customers(customer_deliveries, keep=VERSION_ORDER)
    return customers.dropna(subset=["customer_name", "exported_at"])


class NameHistory:
    """An SCD Type 2 table of customer names and their validity periods, stored in ``folder``.

    A separate table keeps every observed name, even unchanged ones, because a late-arriving row
    can precede an observation and turn it into a change. Each run rebuilds history only for the
    customers in its batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableGroup(spark, folder)

    def create(self, raw_customers: DataFrame) -> None:
        """Initialize with each customer's minimum name in the full extract, unless already created."""
        if self.tables.exists(HISTORY):
            return
        names = keyed.customer_names(keyed.typed_customers(raw_customers)).dropna()
        with self.tables.commit():
            observed = with_baseline_version(names.toDF(*keyed.SUMMARY_KEY))
            self.tables.replace_keys(OBSERVED, observed, "customer_pk")
            initial_versions = self.tables.read(OBSERVED).selectExpr(
                "customer_pk",
                "1L AS version_no",
                "customer_name",
                "CAST(NULL AS timestamp_ntz) AS valid_from",
                "CAST(NULL AS timestamp_ntz) AS valid_to",
            )
            self.tables.replace_keys(HISTORY, initial_versions, "customer_pk")

    def apply(self, customer_deliveries: DataFrame, day_range: DayRange) -> None:
        """Merge the rows received in ``day_range``. Reprocessing a row does not add a version."""
        self.tables.require(HISTORY)
        with self.tables.commit():
            names = _extract_name_versions(day_range.received(customer_deliveries))
            observed = self.tables.read(OBSERVED, names).unionByName(names)
            deduplicated = get_latest_per_key(
                observed, ["customer_pk", "exported_at"], ["row_id"]
            )
            self.tables.replace_keys(OBSERVED, deduplicated, "customer_pk")
            affected_names = self.tables.read(OBSERVED, names)
            versions = build_scd2_history(
                affected_names, "customer_pk", "exported_at", "customer_name"
            )
            self.tables.replace_keys(HISTORY, versions, "customer_pk")

    def history(self) -> DataFrame:
        return self.tables.read(HISTORY)


def customer_name_as_of(
    loan_deliveries: DataFrame, customer_deliveries: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Join each delivered loan row to its customer's name as of the row's export time.

    ``name_source`` records where the name came from: ``delivery``, ``extract`` or ``none``.
    """
    join_key = "book_customer_fk"
    event_time = coalesce("exported_at", "received_at").alias("moment")
    loans = keyed.typed_loans(loan_deliveries, keep=["row_id", event_time])
    name_versions = _extract_name_versions(customer_deliveries).withColumnsRenamed(
        {"customer_pk": join_key, "customer_name": "delivered_name"}
    )
    baseline_names = keyed.customer_names(keyed.typed_customers(raw_customers))
    loans_as_of = as_of_join(loans, name_versions, join_key, "moment", VERSION_ORDER)
    enriched_loans = lookup_join(loans_as_of, baseline_names, join_key, probe=loans)
    names = {"delivery": col("delivered_name"), "extract": col("customer_name")}
    source = first_matching_label(
        {label: name.isNotNull() for label, name in names.items()}, "none"
    )
    return enriched_loans.select(
        "row_id",
        "book_pk",
        join_key,
        coalesce(*names.values(), lit(keyed.UNKNOWN_CUSTOMER)).alias("customer_name"),
        source.alias("name_source"),
    )
