"""Batch jobs that build tables and exports from CSV extracts, overwriting them on every run."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from recordflow.cli.common import (
    CUSTOMERS,
    LOANS,
    TARGET_ARG,
    Argument,
    CommandRegistry,
    create_sql_sink,
)
from recordflow.errors import SourceError
from recordflow.jobs import control_totals, keyed, strict
from recordflow.jobs.curated import curate_loans
from recordflow.jobs.extracts import (
    MALFORMED_TABLE,
    load_customer_extract,
    load_extract,
    load_loan_extract,
    report_malformed_records,
)
from recordflow.jobs.star import save_star_schema
from recordflow.operators.summaries import preview
from recordflow.plans.keyed import loan_facts, typed_customers, typed_loans
from recordflow.quality.duplicates import deduplicate_loans
from recordflow.quality.quarantine import quarantine_loans
from recordflow.sinks.csv_folder import CsvSink
from recordflow.sinks.database import PASSWORD_VARIABLE, Credentials, Database
from recordflow.sources.schemas import LOAN_COLUMNS, LOAN_KEY

EXPORTS_ARG = Argument("exports", help="folder for CSV exports")
ONLY_ARG = Argument(
    "--only", choices=["sql", "csv"], help="write to one sink instead of both"
)
STOP_ON_UNREADABLE_ARG = Argument(
    "--stop-on-unreadable", action="store_true", help="fail on unreadable values"
)

commands = CommandRegistry()


def _build_job_options(args: Namespace) -> keyed.JobOptions:
    return keyed.JobOptions(stop_on_unreadable=args.stop_on_unreadable)


@commands.job(LOANS, TARGET_ARG, STOP_ON_UNREADABLE_ARG)
def stage(spark: SparkSession, args: Namespace) -> None:
    """Save the typed loans as the staging table books_ideal."""
    keyed.stage_loans(
        args.loans, create_sql_sink(spark, args.target), _build_job_options(args)
    )


@commands.job(LOANS, EXPORTS_ARG, STOP_ON_UNREADABLE_ARG)
def export_loans(spark: SparkSession, args: Namespace) -> None:
    """Export loans enriched with allowance, duration and flags as CSV."""
    keyed.export_enriched_loans(
        args.loans, CsvSink(spark, args.exports), _build_job_options(args)
    )


@commands.job(
    LOANS,
    CUSTOMERS,
    TARGET_ARG,
    Argument(
        "--threshold", type=int, default=keyed.FREQUENT_LOANS, help="loans to exceed"
    ),
    STOP_ON_UNREADABLE_ARG,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Save the loan detail and customer summary tables, and preview frequent borrowers."""
    sink = create_sql_sink(spark, args.target)
    frequent_borrowers = keyed.build_report(
        args.loans, args.customers, sink, args.threshold, _build_job_options(args)
    )
    preview(frequent_borrowers).show(truncate=False)


@commands.job(
    LOANS,
    CUSTOMERS,
    TARGET_ARG.as_option(),
    EXPORTS_ARG.as_option(),
    ONLY_ARG,
    STOP_ON_UNREADABLE_ARG,
)
def export_summary(spark: SparkSession, args: Namespace) -> None:
    """Write the customer summary to a table, CSV or both."""
    sql_sink = create_sql_sink(spark, args.target)
    csv_sink = args.exports and CsvSink(spark, args.exports)
    keyed.export_summary(
        args.loans,
        args.customers,
        sql_sink,
        csv_sink,
        args.only,
        _build_job_options(args),
    )


@commands.job(
    LOANS,
    CUSTOMERS,
    EXPORTS_ARG,
    TARGET_ARG.as_option(),
    ONLY_ARG,
    STOP_ON_UNREADABLE_ARG,
)
def export_detail(spark: SparkSession, args: Namespace) -> None:
    """Write the loan detail to a table, CSV or both, and export an audit log."""
    sql_sink = create_sql_sink(spark, args.target)
    csv_sink = CsvSink(spark, args.exports)
    paths = args.loans, args.customers
    keyed.export_audited_detail(
        *paths, sql_sink, csv_sink, args.only, _build_job_options(args)
    )


@commands.job(
    LOANS,
    CUSTOMERS,
    Argument(
        "--local", help="JDBC URL of a trusted database, or folder for catalog tables"
    ),
    Argument("--remote", help=f"JDBC URL that needs --user and ${PASSWORD_VARIABLE}"),
    Argument("--user", help="user name for the remote database"),
    Argument(
        "--table-name", default=strict.RECORDS_TABLE, help="name of the published table"
    ),
    Argument("--preview", action="store_true", help="show the first ten records"),
    Argument(
        "--report-to", help="folder for a CSV of the rows set aside for an unusable id"
    ),
    Argument(
        "--verify",
        nargs="?",
        const=control_totals.MONTHLY_TOTALS_SQL,
        metavar="SQL",
        help="then fail unless each database's own monthly totals equal those of the records",
    ),
    STOP_ON_UNREADABLE_ARG,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the complete, labelled loan records to databases."""
    credentials = Credentials.from_environment(args.user)
    sinks = {
        "local": create_sql_sink(spark, args.local),
        "remote": args.remote and Database(spark, args.remote, credentials),
    }
    databases = {
        role: sink for role, sink in sinks.items() if isinstance(sink, Database)
    }
    if args.verify and not databases:
        raise ValueError("--verify needs a JDBC URL to publish to")
    report_sink = args.report_to and CsvSink(spark, args.report_to)
    published = strict.publish_strict_records(
        spark,
        args.loans,
        args.customers,
        **sinks,
        report_to=report_sink,
        table_name=args.table_name,
        show_preview=args.preview,
        stop_on_unreadable=args.stop_on_unreadable,
    )
    if args.verify:
        control_totals.verify_publication(
            published.records, databases, args.table_name, args.verify, report_sink
        )


@commands.job(
    Argument("paths", nargs="+", help="CSV files or folders of them"), TARGET_ARG
)
def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV files, save truncated or overlong records, and fail if any are found."""
    if not report_malformed_records(
        args.paths, create_sql_sink(spark, args.target)
    ).isEmpty():
        raise SourceError(
            f"some files would be refused; see the table {MALFORMED_TABLE}"
        )


@commands.job(LOANS, TARGET_ARG)
def curate(spark: SparkSession, args: Namespace) -> None:
    """Save a curated loan table, the original versions of corrected data, and an audit log."""
    with load_loan_extract(spark, args.loans).stored() as loans:
        curate_loans(typed_loans(loans.rows), create_sql_sink(spark, args.target))


@commands.job(LOANS, CUSTOMERS, TARGET_ARG)
def star(spark: SparkSession, args: Namespace) -> None:
    """Save a star schema for dashboards: loan facts and title, customer and calendar dimensions."""
    loans = loan_facts(load_loan_extract(spark, args.loans).rows)
    customers = typed_customers(load_customer_extract(spark, args.customers).rows)
    save_star_schema(loans, customers, create_sql_sink(spark, args.target))


@commands.job(LOANS, CUSTOMERS, TARGET_ARG)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Save loans that pass all validation rules and quarantine the rest with failure reasons."""
    customers = typed_customers(load_customer_extract(spark, args.customers).rows)
    with load_extract(spark, args.loans, LOAN_KEY, LOAN_COLUMNS).stored() as loans:
        quarantine_loans(
            loans.rows.select(*LOAN_COLUMNS),
            customers,
            create_sql_sink(spark, args.target),
        )


@commands.job(LOANS, TARGET_ARG)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate loans by id, saving the result and the discarded duplicates separately."""
    with load_loan_extract(spark, args.loans).stored() as loans:
        deduplicate_loans(typed_loans(loans.rows), create_sql_sink(spark, args.target))
