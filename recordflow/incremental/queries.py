"""Queries that run the incremental jobs on a directory of lending tables.

Target tables are created in the scratch folder, deliveries are applied in batches by received
date, and the final table contents are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.incremental import customer_names, delivery_checks, merging
from recordflow.incremental.loan_tables import LoanTables
from recordflow.incremental.month_folders import MonthPartitionedTable
from recordflow.plans.inputs import read_loans
from recordflow.sources.replay import received_day_ranges
from recordflow.sources.tables import read_for_parsing, read_table
from recordflow.workspace import new_scratch_folder


def _build_merged_loan_tables(
    spark: SparkSession, data_dir: str, customers: DataFrame | None
) -> LoanTables:
    tables = LoanTables(spark, new_scratch_folder(spark, "loan-tables"))
    tables.create(read_for_parsing(spark, data_dir, "loans_raw"), customers)
    deliveries = read_table(spark, data_dir, "loan_deliveries")
    for day_range in received_day_ranges(deliveries):
        tables.apply(deliveries, day_range)
    return tables


def loan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the staged loans at their latest versions.

    The table is initialized from the extract. A delivered loan replaces all stored rows with its
    ID unless a newer version exists, so runs are idempotent and order-independent.
    """
    return _build_merged_loan_tables(spark, data_dir, customers=None).loans()


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary after incrementally applying all deliveries.

    Each run rewrites only the customers with added, removed or updated loans. Counts can decrease,
    and customers with no remaining loans are deleted from the summary.
    """
    return _build_merged_loan_tables(
        spark, data_dir, read_table(spark, data_dir, "customers_raw")
    ).summary()


def month_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries and report the changes to each checkout month partition.

    The report has before, removed, added and after row counts per month. Unaffected partitions
    are not rewritten.
    """
    table = MonthPartitionedTable(spark, new_scratch_folder(spark, "month-folders"))
    table.create(read_for_parsing(spark, data_dir, "loans_raw"))
    return table.refresh(read_table(spark, data_dir, "loan_deliveries"), "deliveries")


def loan_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered loan as an insert, update or unchanged against the full extract.

    This is a dry run of the merge. Dates and IDs are compared after parsing, so formatting
    differences do not count as changes.
    """
    deliveries = read_table(spark, data_dir, "loan_deliveries")
    return merging.loan_change_feed(read_loans(spark, data_dir), deliveries)


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer names.

    Each version is valid from its export time until that of the next version. Late-arriving rows
    correct the stored validity periods.
    """
    name_history = customer_names.NameHistory(
        spark, new_scratch_folder(spark, "name-history")
    )
    name_history.create(read_table(spark, data_dir, "customers_raw"))
    deliveries = read_table(spark, data_dir, "customer_deliveries")
    for day_range in received_day_ranges(deliveries):
        name_history.apply(deliveries, day_range)
    return name_history.history()


def customer_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered loan row with its point-in-time customer name.

    Later name changes never affect earlier rows. If no delivered name applies, the name from the
    extract is used.
    """
    return customer_names.customer_name_as_of(
        read_table(spark, data_dir, "loan_deliveries"),
        read_table(spark, data_dir, "customer_deliveries"),
        read_table(spark, data_dir, "customers_raw"),
    )


def delivery_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persistent audit table, with five entries per loan delivery date.

    Re-auditing a date overwrites only that date's partition.
    """
    delivery_audit = delivery_checks.DeliveryAudit(
        spark, new_scratch_folder(spark, "delivery-audit")
    )
    deliveries = read_table(spark, data_dir, "loan_deliveries")
    for day_range in received_day_ranges(deliveries):
        delivery_audit.audit(deliveries, day_range)
    return delivery_audit.entries()


def delivery_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in the bad-value rate for each delivery date and column.

    An alert requires at least five bad values and more than twice the rate of the previous two
    weeks. This usually indicates a change in the source system.
    """
    return delivery_checks.delivery_quality_alerts(
        read_table(spark, data_dir, "loan_deliveries")
    )
