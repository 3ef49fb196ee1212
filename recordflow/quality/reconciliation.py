"""Reconciliation of report totals with the loaded row counts and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from recordflow.functions.columns import all_not_null
from recordflow.functions.dates import (
    duration_days,
    month_label,
    month_number,
    unquoted_date,
)
from recordflow.functions.numbers import truncated_integer
from recordflow.functions.text import missing_to_null
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.keys import total
from recordflow.plans import keyed, strict
from recordflow.sources.schemas import LOAN_COLUMNS


def find_orphan_customer_ids(
    loans: DataFrame, customers: DataFrame, delivered_customers: DataFrame
) -> DataFrame:
    """Find customer ids in ``loans`` but not in ``customers``, and flag those delivered later.

    The three tables are unioned and aggregated once, so no task holds a lookup of all known ids.
    """
    customer_key = "book_customer_fk"
    checkout_col = "book_checkout_date"
    checkouts = drop_null_keys(loans, customer_key).select(
        customer_key, checkout_col, lit(True).alias("lent")
    )
    known_ids = keyed.known_customer_ids(customers).withColumn("known", lit(True))
    delivered_ids = keyed.known_customer_ids(delivered_customers).withColumn(
        "delivered", lit(True)
    )
    return (
        checkouts.unionByName(known_ids, allowMissingColumns=True)
        .unionByName(delivered_ids, allowMissingColumns=True)
        .groupBy(customer_key)
        .agg(
            count("lent").alias("loan_count"),
            F.min(checkout_col).alias("first_checkout_date"),
            F.max(checkout_col).alias("last_checkout_date"),
            (count("delivered") > 0).alias("delivered_later"),
            count("known").alias("known"),
        )
        .filter("loan_count > 0 AND known = 0")
        .drop("known")
    )


def reconcile_row_counts(raw_loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile loaded row counts with the customer summary for each checkout month.

    Both sides are aggregated before the join; multiplying their counts gives the joined row count.
    """
    loan_counts = (
        keyed.parse_raw_loans(raw_loans)
        .groupBy(
            month_number("book_checkout_date").alias("month"),
            col("book_pk").isNotNull().alias("is_loan"),
            col("book_customer_fk").alias("customer_pk"),
        )
        .count()
    )
    customer_counts = customers.groupBy("customer_pk").agg(
        count("*").alias("listings"), count("customer_name").alias("named")
    )
    row_count = col("count")
    match_count = col("listings")
    named_count = col("named")
    loan_rows = when(col("is_loan"), row_count)
    has_customer = col("customer_pk").isNotNull()
    return (
        loan_counts.join(customer_counts, "customer_pk", "left")
        .groupBy(month_label("month").alias("checkout_month"))
        .agg(
            total(row_count).alias("loaded_rows"),
            total(when(~col("is_loan"), row_count)).alias("filtered_rows"),
            total(when(~has_customer, loan_rows)).alias("no_customer_rows"),
            total(when(has_customer & match_count.isNull(), loan_rows)).alias(
                "unknown_customer_rows"
            ),
            total(loan_rows * (match_count - 1)).alias("multiplied_rows"),
            total(loan_rows * coalesce(match_count, lit(1))).alias("detail_rows"),
            total(loan_rows * (match_count - named_count)).alias("nameless_rows"),
            total(loan_rows * named_count).alias("summarised_rows"),
        )
    )


def compare_rule_profiles(raw_loans: DataFrame) -> DataFrame:
    """Count raw rows for each combination of statuses under the keyed and strict rules."""
    loans = keyed.parse_raw_loans(raw_loans).withColumn(
        "strict_duration",
        duration_days(unquoted_date("book_checkout"), "book_returned_date"),
    )
    keyed_status = when(
        col("book_pk").isNotNull(),
        keyed.classify_return(col("borrow_duration"), col("max_borrow_days")),
    )
    ids = map(truncated_integer, ["id", "customer_id"])
    strict_status = when(
        all_not_null([*map(missing_to_null, LOAN_COLUMNS), *ids]),
        keyed.classify_return(col("strict_duration"), lit(strict.ALLOWED_DAYS)),
    )
    return loans.groupBy(
        keyed_status.otherwise("dropped").alias("keyed_verdict"),
        strict_status.otherwise("dropped").alias("strict_verdict"),
    ).agg(count("*").alias("row_count"))
