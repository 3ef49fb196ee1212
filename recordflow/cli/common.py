"""CLI command registration and shared arguments."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from inspect import getdoc
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from recordflow.sinks.base import Sink
from recordflow.sinks.database import Database
from recordflow.sinks.warehouse import Warehouse

Job = Callable[[SparkSession, Namespace], None]


class Argument:
    """A name and the keyword arguments for ``ArgumentParser.add_argument``."""

    def __init__(self, name: str, **settings: Any):
        self.name = name
        self.settings = settings

    def as_option(self) -> Argument:
        return Argument(f"--{self.name}", **self.settings)


class CommandRegistry:
    """Registry of CLI jobs. Function names become subcommands and docstrings become help text."""

    def __init__(self) -> None:
        self._jobs: list[tuple[Job, tuple[Argument, ...], str | None]] = []

    def job(
        self, *arguments: Argument, epilog: str | None = None
    ) -> Callable[[Job], Job]:
        def register(job_fn: Job) -> Job:
            self._jobs.append((job_fn, arguments, epilog))
            return job_fn

        return register

    def add_to(self, subparsers) -> None:
        for job_fn, arguments, epilog in self._jobs:
            parser = subparsers.add_parser(
                job_fn.__name__.replace("_", "-"),
                help=summary(job_fn),
                description=getdoc(job_fn),
                epilog=epilog,
                formatter_class=RawDescriptionHelpFormatter,
            )
            parser.set_defaults(run=job_fn)
            for argument in arguments:
                parser.add_argument(argument.name, **argument.settings)


LOANS = Argument("loans", help="CSV file or folder with the loan extract")
CUSTOMERS = Argument("customers", help="CSV file or folder with the customer extract")
TARGET_ARG = Argument("target", help="JDBC URL, or folder for catalog tables")
DATA_ARG = Argument("data", help="folder of Parquet tables, each named <table>.parquet")
STORE_ARG = Argument(
    "store", help="folder in which the job keeps its tables from run to run"
)
OUTPUT_ARG = Argument(
    "--output", help="new Parquet folder for the result; without it, rows are shown"
)


def summary(obj: Callable) -> str:
    """Return the first line of an object's docstring."""
    return getdoc(obj).partition("\n")[0]


def create_sql_sink(spark: SparkSession, target: str | None) -> Sink | None:
    if target is None:
        return None
    return (
        Database(spark, target)
        if target.startswith("jdbc:")
        else Warehouse(spark, target)
    )


def save_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=80)
