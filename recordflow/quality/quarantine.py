"""Validation of raw loan rows against all rules at once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, split, when

from recordflow.functions.columns import column, concat_matching_labels
from recordflow.functions.text import is_missing, missing_to_null
from recordflow.operators.joins import join_lookups
from recordflow.operators.keys import repeated_keys
from recordflow.plans import keyed
from recordflow.sinks.base import Sink
from recordflow.sources.schemas import LOAN_COLUMNS
from recordflow.workspace import materialize

log = logging.getLogger(__name__)

ACCEPTED_TABLE = "loans_accepted"
QUARANTINE_TABLE = "loans_quarantine"


def with_rejection_reasons(raw_loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the typed columns and ``reasons``, a comma-separated list of failed validation rules.

    Overdue and open loans are valid. A row with no values is flagged only as ``empty_row``.
    """
    # Parse only the ids before the joins to keep the shuffled rows narrow.
    with_ids = keyed.parse_raw_loans(raw_loans).select(
        *raw_loans.columns, "book_pk", "book_customer_fk"
    )
    lookups = {
        "book_pk": repeated_keys(with_ids, "book_pk"),
        "book_customer_fk": keyed.known_customer_ids(customers).withColumn(
            "known", lit(True)
        ),
    }
    customer_id = col("book_customer_fk")
    rules = {
        "bad_id": col("book_pk").isNull(),
        "repeated_id": col("key_rows").isNotNull(),
        "no_title": col("book_name").isNull(),
        "bad_checkout": col("book_checkout_date").isNull(),
        "bad_return": ~is_missing("book_returned") & col("book_returned_date").isNull(),
        "reversed": col("returned_before_checkout"),
        "bad_period": col("max_borrow_days").isNull(),
        "bad_customer": customer_id.isNull(),
        "unknown_customer": customer_id.isNotNull() & col("known").isNull(),
    }
    is_empty = coalesce(*map(missing_to_null, LOAN_COLUMNS)).isNull()
    reasons = when(is_empty, "empty_row").otherwise(concat_matching_labels(rules))
    return keyed.parse_raw_loans(join_lookups(with_ids, lookups)).select(
        *raw_loans.columns, *keyed.TYPED_FIELDS, reasons.alias("reasons")
    )


def quarantine_loans(
    raw_loans: DataFrame, customers: DataFrame, sink: Sink
) -> dict[str, int]:
    """Save valid loans as typed rows, and quarantine invalid rows unchanged with their reasons.

    Logs and returns the row count for each rejection reason.
    """
    is_valid = col("reasons") == ""
    # Materialize only the values that will be saved: typed for valid rows, raw for invalid ones.
    validated = with_rejection_reasons(raw_loans, customers).select(
        *(when(is_valid, column(name)).alias(name) for name in keyed.TYPED_FIELDS),
        *(when(~is_valid, column(name)).alias(name) for name in raw_loans.columns),
        "reasons",
    )
    validated = materialize(validated, "judged-loans")
    quarantined = validated.filter(~is_valid).drop(*keyed.TYPED_FIELDS)
    sink.save(ACCEPTED_TABLE, validated.filter(is_valid).select(*keyed.TYPED_FIELDS))
    sink.save(QUARANTINE_TABLE, quarantined)
    reasons = quarantined.select(explode(split("reasons", ",")).alias("reason"))
    rows_per_reason = dict(sorted(reasons.groupBy("reason").count().collect()))
    for reason, count in rows_per_reason.items():
        log.warning("%d rows were quarantined as %s", count, reason)
    return rows_per_reason
