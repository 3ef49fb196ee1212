"""Entry points that run each streaming job on a folder of lending tables.

The source table is replayed as a stream in several batches. The job stops after each batch and
resumes from its checkpoint for the next. Each query returns the final stored result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.sources.replay import (
    replay_as_stream,
    split_into_batches,
    split_by_received_day,
)
from recordflow.sources.tables import read_table
from recordflow.streaming import loans
from recordflow.streaming.customers import CustomerUpsertFeed
from recordflow.streaming.feed_job import FeedJob
from recordflow.streaming.overdue_alerts import OverdueAlertFeed
from recordflow.workspace import new_scratch_folder


def _replay(job: FeedJob, batches: Sequence[DataFrame]) -> DataFrame:
    for feed in replay_as_stream(batches):
        job.catch_up(feed)
    return job.result()


def _loan_delivery_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_received_day(read_table(spark, data_dir, "loan_deliveries"))


def stream_loan_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table from the loan feed: every version, with flags and customer names.

    Rows without a parseable id are quarantined, and late rows are never dropped.
    """
    customers = read_table(spark, data_dir, "customers_raw")
    job = loans.LoanDetailFeed(
        spark, new_scratch_folder(spark, "loan-detail"), customers
    )
    return _replay(job, _loan_delivery_batches(spark, data_dir))


def stream_loans_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full loan extract and return the customer summary.

    The result matches the batch summary regardless of row order or batch boundaries.
    """
    customers = read_table(spark, data_dir, "customers_raw")
    job = loans.CustomerSummaryFeed(
        spark, new_scratch_folder(spark, "customer-summary"), customers
    )
    return _replay(job, split_into_batches(read_table(spark, data_dir, "loans_raw")))


def stream_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit counts per export hour, excluding late rows.

    Rows without an export time, or received more than 48 hours after it, are quarantined, so each
    hour's counts are final after two days.
    """
    job = loans.AuditCountsFeed(spark, new_scratch_folder(spark, "audit-counts"))
    return _replay(job, _loan_delivery_batches(spark, data_dir))


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loan feed, keeping one row per version.

    Duplicates are detected no matter how late they arrive. A row that differs in any field or in
    its export time is a new version.
    """
    job = loans.LoanDeduplicationFeed(spark, new_scratch_folder(spark, "loan-versions"))
    return _replay(job, _loan_delivery_batches(spark, data_dir))


def stream_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loan in the feed has both a checkout event and a return event.

    The events may arrive in either order. A status other than ``matched`` suggests an unreturned
    book or a lost event.
    """
    job = loans.ReturnMatcher(spark, new_scratch_folder(spark, "return-matching"))
    return _replay(job, _loan_delivery_batches(spark, data_dir))


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and renamed customers from the feed and return the customer table.

    The latest exported row per id is kept, regardless of arrival order. Rows missing an id or a
    name are quarantined.
    """
    customers = read_table(spark, data_dir, "customers_raw")
    job = CustomerUpsertFeed(spark, new_scratch_folder(spark, "customers"), customers)
    return _replay(
        job, split_by_received_day(read_table(spark, data_dir, "customer_deliveries"))
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per loan that was ever overdue, through the end of the feed's last day.

    Days are closed as the feed advances, so an alert fires even if no further rows arrive for the
    loan.
    """
    job = OverdueAlertFeed(spark, new_scratch_folder(spark, "overdue-alerts"))
    batches = _loan_delivery_batches(spark, data_dir)
    _replay(job, batches)
    (last_day,) = batches[-1].agg(F.max(col("received_at").cast("date"))).first()
    if last_day:
        job.close_day(last_day)
    return job.result()
