"""Incremental and streaming jobs that persist tables across runs, plus table maintenance."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from recordflow.cli.common import (
    CUSTOMERS,
    DATA_ARG,
    OUTPUT_ARG,
    STORE_ARG,
    Argument,
    CommandRegistry,
    save_or_show,
    summary,
)
from recordflow.files.ingest import InboxIngest
from recordflow.incremental.customer_names import NameHistory
from recordflow.incremental.delivery_checks import DeliveryAudit
from recordflow.incremental.loan_tables import LoanTables
from recordflow.incremental.month_folders import MonthPartitionedTable
from recordflow.jobs.extracts import load_customer_extract
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.deliveries import DayRange, read_feed
from recordflow.sources.tables import read_table
from recordflow.streaming import loans as loan_feeds
from recordflow.streaming.customers import CustomerUpsertFeed
from recordflow.streaming.feed_job import FeedJob, FeedJobWithCustomers
from recordflow.streaming.overdue_alerts import OverdueAlertFeed

FEED_JOBS: dict[str, type[FeedJob]] = {
    "loan-detail": loan_feeds.LoanDetailFeed,
    "customer-summary": loan_feeds.CustomerSummaryFeed,
    "audit-counts": loan_feeds.AuditCountsFeed,
    "drop-resent": loan_feeds.LoanDeduplicationFeed,
    "match-returns": loan_feeds.ReturnMatcher,
    "customer-upsert": CustomerUpsertFeed,
    "overdue-alerts": OverdueAlertFeed,
}

DATE_RANGE_ARGS = (
    Argument(
        "first_day", type=date.fromisoformat, help="first received day, as YYYY-MM-DD"
    ),
    Argument("last_day", type=date.fromisoformat, help="last received day, included"),
)

commands = CommandRegistry()


@commands.job(
    Argument("inbox", help="folder into which loan files are dropped"),
    STORE_ARG,
    Argument(
        "--start-at",
        default="",
        help="pass over names before this, such as earlier days",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the loan files that have arrived in an inbox since the last run."""
    InboxIngest(spark, args.inbox, args.store).run(args.start_at)


@commands.job(DATA_ARG, STORE_ARG, *DATE_RANGE_ARGS)
def apply_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Apply deliveries in a date range to the loan, summary, name history and audit tables.

    Tables are stored in the loans, names and audit subdirectories. The first run initialises them
    from the full extracts. Reprocessing any date range is safe.
    """
    date_range = DayRange(args.first_day, args.last_day)
    customers = read_table(spark, args.data, "customers_raw")
    deliveries = read_table(spark, args.data, "loan_deliveries")
    DeliveryAudit(spark, f"{args.store}/audit").audit(deliveries, date_range)
    loan_tables = LoanTables(spark, f"{args.store}/loans")
    loan_tables.create(read_table(spark, args.data, "loans_raw"), customers)
    loan_tables.apply(deliveries, date_range)
    name_history = NameHistory(spark, f"{args.store}/names")
    name_history.create(customers)
    name_history.apply(read_table(spark, args.data, "customer_deliveries"), date_range)


@commands.job(DATA_ARG, STORE_ARG, *DATE_RANGE_ARGS)
def refresh_months(spark: SparkSession, args: Namespace) -> None:
    """Apply deliveries in a date range to a plain Parquet loan table partitioned by month."""
    date_range = DayRange(args.first_day, args.last_day)
    table = MonthPartitionedTable(spark, args.store)
    table.create(read_table(spark, args.data, "loans_raw"))
    deliveries = date_range.received(read_table(spark, args.data, "loan_deliveries"))
    partition_stats = table.refresh(deliveries, name=str(date_range))
    partition_stats.filter("rewritten").orderBy(
        partition_stats.rows_added.desc()
    ).show()


@commands.job(
    Argument(
        "name", choices=list(FEED_JOBS), metavar="name", help="one of the jobs below"
    ),
    Argument("feed", help="folder in which the feed's Parquet files land"),
    STORE_ARG,
    CUSTOMERS.as_option(),
    Argument(
        "--interval", help="keep running, with a batch every '5 minutes' or the like"
    ),
    Argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    ),
    epilog="\n".join(f"{name}\n    {summary(job)}" for name, job in FEED_JOBS.items()),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its last checkpoint until all available data is processed."""
    job_class = FEED_JOBS[args.name]
    if not issubclass(job_class, FeedJobWithCustomers):
        job = job_class(spark, args.store)
    elif args.customers:
        job = job_class(
            spark, args.store, load_customer_extract(spark, args.customers).rows
        )
    else:
        raise ValueError(f"{args.name} needs --customers")
    stream_df = read_feed(spark, args.feed, job.feed_schema, args.batch_bytes)
    job.start(stream_df, args.interval).awaitTermination()


@commands.job(
    STORE_ARG, Argument("day", type=date.fromisoformat, help="the day, as YYYY-MM-DD")
)
def close_day(spark: SparkSession, args: Namespace) -> None:
    """Emit overdue alerts through the end of a day without waiting for the next day's data."""
    OverdueAlertFeed(spark, args.store).close_day(args.day)


@commands.job(
    STORE_ARG,
    Argument("table", nargs="?", help="leave out to list the tables"),
    OUTPUT_ARG,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the current snapshot of a stored table, or export it to plain Parquet."""
    tables = TableGroup(spark, args.store)
    if args.table:
        save_or_show(tables.read(args.table), args.output)
    else:
        print("\n".join(tables.names()))


@commands.job(STORE_ARG)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List a stopped job's unused directories for cleanup under your retention policy."""
    print("\n".join(TableGroup(spark, args.store).unused_folders()))
