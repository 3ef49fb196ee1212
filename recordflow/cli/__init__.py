"""Run a lending-records job. Each job has its own --help."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from recordflow.cli import analysis, batch, stored
from recordflow.errors import RecordflowError, summarise_error
from recordflow.session import build_session
from recordflow.workspace import scratch_scope

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for module in (batch, stored, analysis):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (RecordflowError, AnalysisException, ValueError) as error:
        log.error("%s", summarise_error(error))
        return 1
    return 0
