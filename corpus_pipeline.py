"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including extra ones. Null text is treated as empty,
text is never truncated, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from recordflow import filesystem
from recordflow.cli.common import DATA_ARG, summary
from recordflow.llm.exact_dedup import drop_exact_duplicates
from recordflow.llm.packing import assemble_sequences, pack_pieces
from recordflow.llm.queries import (
    build_checksummed_pieces,
    fit_toxicity,
    read_documents,
)
from recordflow.llm.secret_scan import SecretLedger
from recordflow.llm.simhash import drop_near_duplicates
from recordflow.session import build_session
from recordflow.workspace import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Predictions use only the text, so ``docs`` needs no labels and duplicates get the same result.
    """
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    return SecretLedger(spark).redact(docs, recompute={"n_chars": length("text")})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return each piece's training sequence position and token ``ids``."""
    packed_df = pack_pieces(build_checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and materialise each stage, returning packed pieces of the clean, deduplicated corpus."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Clean a corpus, and save it as padded training sequences."""
    parser = argparse.ArgumentParser(description=summary(main))
    parser.add_argument(DATA_ARG.name, **DATA_ARG.settings)
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
