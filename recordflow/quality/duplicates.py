"""Deduplicate loans by id and detect duplicates entered under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    struct,
    unix_date,
)

from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import repeated_keys
from recordflow.operators.sizing import materialize_unless_small
from recordflow.plans.keyed import TYPED_FIELDS
from recordflow.sinks.base import Sink
from recordflow.workspace import materialize

DEDUPLICATED_TABLE = "loans_deduplicated"
DISCARDED_TABLE = "loans_discarded"


def deduplicate_loans(loans: DataFrame, sink: Sink) -> None:
    """Save typed ``loans`` deduplicated by id, and write the discarded rows to a separate table."""
    deduplicated, discarded = split_duplicates(loans)
    sink.save(DISCARDED_TABLE, discarded)
    sink.save(DEDUPLICATED_TABLE, deduplicated)


def split_duplicates(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed ``loans`` into one intact row per id and the discarded duplicates.

    Keeps the row with the latest return, breaking ties by latest checkout, then by smallest
    customer, title and period. Nulls always sort last. ``key_rows`` is the id's original row count.
    Only rows with duplicate ids are ranked.
    """
    counted = lookup_join(loans, repeated_keys(loans, "book_pk"), "book_pk").fillna(
        {"key_rows": 1}
    )
    counted = materialize(
        counted.withColumn("row_no", monotonically_increasing_id()), "loans"
    )
    unique = counted.filter("key_rows = 1")
    duplicates = counted.filter("key_rows > 1")
    sort_cols = [
        -unix_date("book_returned_date"),
        -unix_date("book_checkout_date"),
        *map(
            col, ["book_customer_fk", "book_name", "maximum_days_to_borrow", "row_no"]
        ),
    ]
    sort_key = struct(
        *(part for value in sort_cols for part in (value.isNull(), value))
    )
    top_ranked = duplicates.groupBy("book_pk").agg(
        min_by("row_no", sort_key).alias("row_no")
    )
    # Row numbers are unique, so these joins avoid skew even when one id is a hot key.
    top_ranked = materialize(top_ranked.select("row_no"), "winners")
    discarded = duplicates.join(top_ranked, "row_no", "left_anti")
    deduplicated = unique.unionByName(
        duplicates.join(top_ranked, "row_no", "left_semi")
    )
    return deduplicated.select(*TYPED_FIELDS, "key_rows"), discarded.select(
        *TYPED_FIELDS
    )


def find_double_entered_loans(loans: DataFrame) -> DataFrame:
    """Find loans whose customer, title and both dates match those of a smaller id, ``original_pk``.

    Each duplicate is paired only with the smallest id, so the output is linear in the group size.
    """
    required = ["book_customer_fk", "title", "book_checkout_date"]
    # Use a struct as the join key so that null return dates compare equal.
    entries = drop_null_keys(loans, *required).select(
        struct(*required, "book_returned_date").alias("loan"), "book_pk"
    )
    entries = materialize(entries, "entries")
    originals = (
        entries.groupBy("loan")
        .agg(F.min("book_pk").alias("original_pk"), F.max("book_pk").alias("last_pk"))
        .filter(col("original_pk") < col("last_pk"))
    )
    return (
        lookup_join(entries, materialize_unless_small(originals), "loan", "inner")
        .filter(col("book_pk") != col("original_pk"))
        .select("book_pk", "original_pk", "loan.*")
        .distinct()
    )
