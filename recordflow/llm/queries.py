"""Corpus queries that run each operator with production settings on a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for a subset of them, and ``pages`` (page_id, url, html). Where an operator returns large
values, the query reports their checksums so that runs can be compared.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from recordflow.llm.batches import TOKEN_ID_DTYPE, resolve_tokenizer_path
from recordflow.llm.bpe import BpeCodec, read_ranks
from recordflow.llm.exact_dedup import find_exact_duplicates
from recordflow.llm.language import LanguageFilter
from recordflow.llm.packing import tokenise_and_split, pack_pieces
from recordflow.llm.quality import LikelihoodRatio, evaluate_quality
from recordflow.llm.rows import null_to_empty
from recordflow.llm.screen import filter_by_keys
from recordflow.llm.secret_scan import BASE_RULES, REPORT_RULES, SecretLedger
from recordflow.llm.sharding import assign_shards
from recordflow.llm.simhash import find_near_duplicates
from recordflow.llm.toxicity import ToxicityModel
from recordflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from recordflow.sources.tables import read_for_parsing, read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Equivalent DuckDB SQL for two of the queries.
EXACT_DUPLICATES_SQL = (files(__package__) / "sql" / "exact_duplicates.sql").read_text(
    "utf-8"
)
URL_VERDICTS_SQL = (files(__package__) / "sql" / "url_verdicts.sql").read_text("utf-8")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its position in a 2,048-token training sequence."""
    pieces = build_checksummed_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    dedup_results = find_near_duplicates(read_documents(spark, data_dir))
    return dedup_results.withColumn("fingerprint", lpad(_hex("fingerprint"), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", _hex("sha256")).drop("sha256")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its tokens and decoded text."""
    codec = BpeCodec(
        spark, read_ranks(resolve_tokenizer_path(BPE_RANKS, tokenizer_dir))
    )
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule.

    A Parquet table of ``verdict``, ``host`` and ``path`` at ``rules_path`` replaces ``URL_RULES``.
    """
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rule_table(spark, URL_RULES)
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    scored = fit_toxicity(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles those labelled good."""
    docs = read_documents(spark, data_dir)
    positive_labels = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    ratio_model = LikelihoodRatio.fit(
        filter_by_keys(docs, positive_labels, "doc_id"), docs
    )
    return evaluate_quality(docs, ratio_model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of equal row count, stratified by source."""
    text_bytes = null_to_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_documents(spark, data_dir)
    is_holdout = _in_fold(2, of=4)
    predictions = LanguageFilter.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Locate secrets in each document. With a ``ledger_folder``, known texts aren't rescanned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    scanned = SecretLedger(spark, ledger_folder, REPORT_RULES).scan(docs)
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and split ``docs`` into pieces for packing, each with a checksum of its ``ids``."""
    pieces = tokenise_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if there are too few row groups."""
    return read_for_parsing(spark, data_dir, "documents", task_bytes=8 << 20)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _hex(col_name: str) -> Column:
    return lower(F.hex(col_name))
