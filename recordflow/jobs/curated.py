"""Build the curated loans table, with an audit trail of every removed or changed row."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from recordflow.functions.columns import all_not_null
from recordflow.functions.text import fold_text
from recordflow.matching.clusters import title_variant_clusters
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import total
from recordflow.operators.sizing import materialize_unless_small
from recordflow.plans.keyed import TYPED_FIELDS, enrich_loans
from recordflow.quality.date_errors import propose_date_repair
from recordflow.quality.duplicates import split_duplicates
from recordflow.sinks.base import Sink
from recordflow.sources.schemas import EXTRACT_DATE
from recordflow.workspace import materialize

CURATED_TABLE = "loans_curated"
ORIGINALS_TABLE = "loans_curated_originals"
AUDIT_TABLE = "loans_curated_audit"

_REMOVED, _CHANGED = "removed", "changed"
_CURATED_COLUMNS = (
    "book_pk",
    "title",
    "book_checkout_date",
    "book_returned_date",
    "book_customer_fk",
    "repair",
    "returned_overdue",
    "source_rows",
)


def curate_loans(
    loans: DataFrame, sink: Sink, extract_date: date = EXTRACT_DATE
) -> None:
    """Overwrite the curated, originals and audit tables in ``sink`` from typed ``loans``.

    The curated table has one row per id. Reversed dates are repaired where a single entry error
    explains them, misspelled titles are canonicalised and duplicate loans are merged;
    ``source_rows`` counts the input rows behind each output row. The originals table holds the
    original typed fields of every row that a stage removed or changed. The audit table holds each
    stage's input, removed and changed row counts.
    """
    stages: dict[str, Callable[[DataFrame], DataFrame]] = {
        "deduplicate_ids": _deduplicate_ids,
        "repair_dates": partial(_repair_dates, extract_date=extract_date),
        "unify_titles": _canonicalise_titles,
        "merge_double_entries": _merge_duplicate_loans,
    }
    action = col("fate")
    original_dfs = []
    audit_dfs = []
    for step, (name, stage) in enumerate(stages.items(), start=1):
        # Each stage returns all its input rows and flags removed or changed ones in `fate`.
        flagged_df = stage(loans)
        stage_cols = lit(step).cast("long").alias("step"), lit(name).alias("stage")
        original_dfs.append(
            flagged_df.filter(action.isNotNull()).select(
                *stage_cols, action, "original.*"
            )
        )
        counts = (
            total(action == value).alias(f"rows_{value}")
            for value in (_REMOVED, _CHANGED)
        )
        audit_dfs.append(
            flagged_df.agg(*stage_cols, count("*").alias("rows_taken"), *counts)
        )
        loans = flagged_df.filter(~action.eqNullSafe(_REMOVED)).drop("fate")

    sink.save(ORIGINALS_TABLE, reduce(DataFrame.unionByName, original_dfs))
    sink.save(CURATED_TABLE, enrich_loans(loans).select(*_CURATED_COLUMNS))
    sorted_audit_df = (
        reduce(DataFrame.unionByName, audit_dfs)
        .repartition(1)
        .sortWithinPartitions("step")
    )
    sink.save(AUDIT_TABLE, sorted_audit_df)


def _deduplicate_ids(loans: DataFrame) -> DataFrame:
    unique_df, duplicates_df = split_duplicates(loans)
    removed_df = duplicates_df.withColumn("fate", lit(_REMOVED))
    flagged_df = materialize(
        unique_df.unionByName(removed_df, allowMissingColumns=True), "unique-loans"
    )
    original = struct(*TYPED_FIELDS).alias("original")
    return flagged_df.select(
        *TYPED_FIELDS, original, col("key_rows").alias("source_rows"), "fate"
    )


def _repair_dates(loans: DataFrame, extract_date: date) -> DataFrame:
    checkout = col("book_checkout_date")
    returned = col("book_returned_date")
    proposal = when(returned < checkout, propose_date_repair(extract_date))
    updates = {
        "repair": when(returned < checkout, coalesce("proposal.repair", lit("none"))),
        "book_checkout_date": coalesce("proposal.start", checkout),
        "book_returned_date": coalesce("proposal.end", returned),
        "title": fold_text("book_name"),
        "fate": when(col("proposal").isNotNull(), _CHANGED),
    }
    return loans.withColumn("proposal", proposal).withColumns(updates).drop("proposal")


def _canonicalise_titles(loans: DataFrame) -> DataFrame:
    variants_df = title_variant_clusters(loans).filter("title != canonical_title")
    canonical = col("canonical_title")
    updates = {
        "title": coalesce(canonical, "title"),
        "fate": when(canonical.isNotNull(), _CHANGED),
    }
    joined_df = lookup_join(
        loans, materialize_unless_small(variants_df.select("title", canonical)), "title"
    )
    return materialize(
        joined_df.withColumns(updates).drop("canonical_title"), "unified-loans"
    )


def _merge_duplicate_loans(loans: DataFrame) -> DataFrame:
    required_cols = ["book_customer_fk", "title", "book_checkout_date"]
    # Use a struct as the join key so that null return dates compare equal.
    keyed_df = loans.withColumn("loan", struct(*required_cols, "book_returned_date"))
    duplicate_groups_df = (
        keyed_df.filter(all_not_null(required_cols))
        .groupBy("loan")
        .agg(F.min("book_pk"), F.max("book_pk"), F.sum("source_rows"))
        .toDF("loan", "first_pk", "last_pk", "all_rows")
        .filter("first_pk < last_pk")
    )
    updates = {
        "fate": when(col("book_pk") > col("first_pk"), _REMOVED),
        "source_rows": coalesce("all_rows", "source_rows"),
    }
    return lookup_join(
        keyed_df, materialize_unless_small(duplicate_groups_df), "loan"
    ).withColumns(updates)
