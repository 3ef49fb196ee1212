"""Keyed cleaning rules: keep every row with a parseable id and set unparseable values to null.

Duplicate ids are kept, the allowed loan duration is parsed from the period text, and suspicious
loans are flagged rather than dropped. The inputs are raw tables with normalised column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from recordflow.functions.columns import (
    ColumnOrName,
    all_not_null,
    built_once,
    first_matching_label,
)
from recordflow.functions.dates import (
    cleaned_date,
    date_order_flag,
    day_first_date,
    duration_days,
    overdue_flag,
)
from recordflow.functions.numbers import exact_integer
from recordflow.functions.periods import period_days
from recordflow.functions.text import fold_text, is_missing, missing_to_null
from recordflow.operators.cleaning import drop_null_keys, prevent_filter_pushdown
from recordflow.operators.joins import left_join_keys, lookup_join
from recordflow.operators.summaries import grouped_summary

TYPED_FIELDS = (
    "book_pk",
    "book_name",
    "book_checkout_date",
    "book_returned_date",
    "maximum_days_to_borrow",
    "book_customer_fk",
)
SUMMARY_KEY = ("customer_pk", "customer_name")
UNKNOWN_CUSTOMER = "Unknown Customer"


@built_once
def parsed_fields() -> Mapping[str, Column]:
    """Return expressions that parse loan ids and dates. Only the checkout is unquoted and trimmed."""
    return {
        "book_pk": exact_integer("id"),
        "book_checkout_date": cleaned_date("book_checkout"),
        "book_returned_date": day_first_date("book_returned"),
        "book_customer_fk": exact_integer("customer_id"),
    }


@built_once
def _text_fields() -> Mapping[str, Column]:
    return {
        "book_name": missing_to_null("books"),
        "maximum_days_to_borrow": missing_to_null("days_allowed_to_borrow"),
    }


def _with_typed_fields(raw_df: DataFrame) -> DataFrame:
    fields = {**parsed_fields(), **_text_fields()}
    parsed = {name for name, dtype in raw_df.dtypes if dtype != "string"}
    return raw_df.withColumns(
        {name: fields[name] for name in TYPED_FIELDS if name not in parsed}
    )


def typed_loans(raw_df: DataFrame, keep: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Return the ``keep`` columns, then the typed fields, for each raw row with a parseable id.

    Any :func:`parsed_fields` already stored alongside the raw columns are not parsed again.
    """
    return drop_null_keys(
        _with_typed_fields(raw_df).select(*keep, *TYPED_FIELDS), "book_pk"
    )


@built_once
def _duration_columns() -> Mapping[str, Column]:
    return {
        "max_borrow_days": period_days("maximum_days_to_borrow"),
        "borrow_duration": duration_days("book_checkout_date", "book_returned_date"),
    }


@built_once
def _flag_columns() -> Mapping[str, Column]:
    return {
        "returned_overdue": overdue_flag("borrow_duration", "max_borrow_days"),
        "returned_before_checkout": date_order_flag(
            "book_checkout_date", "book_returned_date"
        ),
    }


def enrich_loans(loans: DataFrame) -> DataFrame:
    """Add allowed and actual durations and non-null overdue and date-order flags to typed loans."""
    return loans.withColumns(_duration_columns()).withColumns(_flag_columns())


def parse_raw_loans(raw_df: DataFrame) -> DataFrame:
    """Add the typed and :func:`enrich_loans` columns to all raw rows, even those without a key."""
    return enrich_loans(_with_typed_fields(raw_df))


def loan_facts(raw_df: DataFrame, keep: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Return enriched loans with two additional reporting columns.

    ``title`` is normalised for case and whitespace. ``still_out`` is true if the return date is
    missing, as opposed to unparseable. Unused columns are never computed.
    """
    still_out = is_missing("book_returned").alias("still_out")
    loans = enrich_loans(typed_loans(raw_df, keep=[*keep, still_out]))
    return loans.withColumn("title", fold_text("book_name"))


def classify_return(duration: Column, allowed_days: Column) -> Column:
    """Classify a loan's return as ``undated``, ``reversed``, ``overdue`` or ``on_time``."""
    conditions = {
        "undated": duration.isNull(),
        "reversed": duration < 0,
        "overdue": duration > allowed_days,
    }
    return first_matching_label(conditions, otherwise="on_time")


def completed_loans(loans: DataFrame, *required: str) -> DataFrame:
    """Filter to enriched loans returned on or after checkout with non-null ``required`` columns."""
    return drop_null_keys(loans, "borrow_duration", *required).filter(
        col("borrow_duration") >= 0
    )


def completed_or_open_loans(facts: DataFrame, *required: str) -> DataFrame:
    """Filter :func:`loan_facts` to valid open or closed intervals with non-null ``required`` columns."""
    checkout = col("book_checkout_date")
    returned = col("book_returned_date")
    loans = prevent_filter_pushdown(
        facts, "book_checkout_date", "book_returned_date", *required
    )
    return loans.filter(
        all_not_null([checkout, *required])
        & (col("still_out") | (returned >= checkout))
    )


def typed_customers(raw_df: DataFrame, keep: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Return typed customer rows with a parseable id, keeping duplicates and missing names."""
    customers = raw_df.select(
        exact_integer("customer_id").alias("customer_pk"),
        missing_to_null("customer_name").alias("customer_name"),
        *keep,
    )
    return drop_null_keys(customers, "customer_pk")


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct ids of typed customers, aliased to the loans' foreign key column."""
    return customers.select(col("customer_pk").alias("book_customer_fk")).distinct()


def customer_names(customers: DataFrame) -> DataFrame:
    """Return the minimum name per ``book_customer_fk``, so duplicates cause no join fan-out."""
    by_id = customers.groupBy(col("customer_pk").alias("book_customer_fk"))
    return by_id.agg(F.min("customer_name").alias("customer_name"))


def loan_detail(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each loan to every matching typed customer row; unmatched loans appear once."""
    detail = left_join_keys(loans, customers, "book_customer_fk", "customer_pk")
    return detail.drop("book_customer_fk")


def aggregate_loan_totals(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, first checkout and last return per customer id. Supports streaming."""
    return loans.groupBy(col("book_customer_fk").alias("customer_pk")).agg(
        count("*").alias("loan_count"),
        F.min("book_checkout_date").alias("first_checkout_date"),
        F.max("book_returned_date").alias("last_return_date"),
    )


def join_names_to_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Join names to :func:`aggregate_loan_totals`, one row per customer id and non-null name."""
    names = grouped_summary(customers, SUMMARY_KEY, listings=count("*"))
    return lookup_join(names, totals, "customer_pk", "inner", probe=customers).select(
        *SUMMARY_KEY,
        (col("loan_count") * col("listings")).alias("total_books_borrowed"),
        "first_checkout_date",
        "last_return_date",
    )


def loans_per_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise :func:`loan_detail` per customer id and name without computing the row-level join.

    Unmatched loans and missing names are excluded, and a customer listed twice is counted twice.
    Both sides are pre-aggregated, so a hot key with a third of all loans joins as a single row.
    """
    return join_names_to_totals(
        aggregate_loan_totals(drop_null_keys(loans, "book_customer_fk")), customers
    )
