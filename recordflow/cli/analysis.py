"""Analysis jobs: named queries, ad hoc SQL, table audits, and model training and scoring."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from recordflow import catalog, filesystem
from recordflow.cli.common import (
    DATA_ARG,
    LOANS,
    OUTPUT_ARG,
    STORE_ARG,
    TARGET_ARG,
    Argument,
    CommandRegistry,
    save_or_show,
    create_sql_sink,
    summary,
)
from recordflow.jobs.extracts import load_loan_extract
from recordflow.models.returns import LoanDurationModel, OverdueRiskModel
from recordflow.operators.audit import audit_table
from recordflow.operators.cleaning import require_columns
from recordflow.plans.keyed import loan_facts
from recordflow.sinks.database import Database

MODELS = {"overdue-risk": OverdueRiskModel, "loan-duration": LoanDurationModel}

MODEL_ARG = Argument("model", choices=list(MODELS), help="what to predict")

commands = CommandRegistry()


def _format_query_list() -> str:
    lines = []
    for area in catalog.AREAS:
        lines.append(f"{area}:")
        lines += [
            f"  {name}\n      {summary(q)}"
            for name, q in catalog.get_area_queries(area).items()
        ]
    return "\n".join(lines)


@commands.job(
    Argument("name", help="one of the queries below"),
    DATA_ARG,
    OUTPUT_ARG,
    epilog=_format_query_list(),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query, specified as <name> or <area>.<name>, against a directory of tables."""
    query_fn = catalog.get_all_queries().get(args.name.rpartition(".")[2])
    if query_fn is None:
        raise ValueError(f"there is no query {args.name}")
    save_or_show(query_fn(spark, args.data), args.output)


@commands.job(
    TARGET_ARG,
    Argument("statement", help="Spark SQL, with :name markers for parameters"),
    Argument("--tables", nargs="+", help="the saved tables that it reads"),
    Argument(
        "--parameters", type=json.loads, help='a JSON object, such as {"threshold": 2}'
    ),
    Argument(
        "--in-database",
        action="store_true",
        help="let the database run it, in its dialect",
    ),
    OUTPUT_ARG,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against tables saved by a batch job."""
    sink = create_sql_sink(spark, args.target)
    if args.in_database and isinstance(sink, Database) and not args.parameters:
        result_df = sink.ask(args.statement)
    elif args.tables and not args.in_database:
        result_df = sink.query(args.statement, args.tables, args.parameters)
    else:
        raise ValueError(
            "give either --tables, or --in-database with a JDBC URL and no parameters"
        )
    save_or_show(result_df, args.output)


@commands.job(
    Argument("table", help="Parquet file or folder"),
    Argument("--key", nargs="+", required=True, help="the columns of the primary key"),
    Argument(
        "--start", required=True, help="the date or time column that should come first"
    ),
    Argument(
        "--end", required=True, help="the date or time column that should come second"
    ),
    Argument(
        "--flag",
        default="out_of_order",
        help="what to call rows that end before they start",
    ),
    OUTPUT_ARG,
)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Count missing keys, duplicate keys and out-of-order dates in any table."""
    required_columns = [*args.key, args.start, args.end]
    df = require_columns(
        spark.read.parquet(args.table), required_columns, source=args.table
    )
    table_name = filesystem.file_name(args.table)
    save_or_show(
        audit_table(df, table_name, args.key, args.start, args.end, args.flag),
        args.output,
    )


@commands.job(
    MODEL_ARG,
    LOANS,
    STORE_ARG,
    Argument(
        "cutoff",
        type=date.fromisoformat,
        help="the first day to hold out, as YYYY-MM-DD",
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on loans before the cutoff, save it, and evaluate it on the holdout set."""
    loans = loan_facts(load_loan_extract(spark, args.loans).rows)
    MODELS[args.model](spark, args.store).backtest(loans, args.cutoff)


@commands.job(MODEL_ARG, LOANS, STORE_ARG, OUTPUT_ARG)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score each loan in an extract with a saved model."""
    with load_loan_extract(spark, args.loans).stored() as loans:
        scored_df = MODELS[args.model](spark, args.store).score(loan_facts(loans.rows))
        save_or_show(scored_df, args.output)
