"""Run one corpus operator over a folder of Parquet tables, and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from recordflow.cli.common import (
    DATA_ARG,
    OUTPUT_ARG,
    Argument,
    CommandRegistry,
    save_or_show,
    summary,
)
from recordflow.llm import queries
from recordflow.llm.sharding import assign_shards, write_shards
from recordflow.session import build_session
from recordflow.sources.tables import read_table
from recordflow.workspace import scratch_scope

JOBS = (
    queries.url_verdicts,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.secret_findings,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.shard_assignment,
)

# These parameters are exposed as CLI options on any query that accepts them.
OPTIONS = {
    "rules_path": "Parquet table of URL rules, with the columns verdict, host and path",
    "ledger_folder": "folder that remembers from run to run which texts have been scanned",
    "tokenizer_dir": "folder with the vocabulary files; by default, TOKENIZER_DIR",
}

exports = CommandRegistry()


@exports.job(
    DATA_ARG,
    Argument("output", help="new folder, which gets a subfolder for each shard"),
    Argument("--shards", type=int, default=queries.SHARDS, help="the number of shards"),
    Argument("--seed", type=int, default=0, help="decides the order of the documents"),
)
def export_shards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the full documents as shuffled shards, stratified by source."""
    docs = read_table(spark, args.data, "documents")
    write_shards(assign_shards(docs, args.shards, seed=args.seed), args.output)


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
):
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    save_or_show(query(spark, args.data, **options), args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for query in JOBS:
        job_parser = subparsers.add_parser(query.__name__, help=summary(query))
        job_parser.set_defaults(run=partial(_run_query, query))
        for argument in (DATA_ARG, OUTPUT_ARG):
            job_parser.add_argument(argument.name, **argument.settings)
        for name in OPTIONS.keys() & signature(query).parameters.keys():
            job_parser.add_argument(f"--{name.replace('_', '-')}", help=OPTIONS[name])
    exports.add_to(subparsers)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.run(spark, args)


if __name__ == "__main__":
    main()
