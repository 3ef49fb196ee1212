"""Customer reports on borrowing activity, overdue loans and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from recordflow.functions.dates import duration_days, month_label, month_number
from recordflow.functions.text import fill_missing
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.intervals import (
    merge_overlapping_intervals,
    compute_peak_overlap,
)
from recordflow.operators.joins import lookup_join
from recordflow.operators.ordering import with_descending_rank
from recordflow.operators.sizing import materialize_unless_small
from recordflow.plans import keyed
from recordflow.workspace import materialize

BORROWER_KEY = "book_customer_fk"


def _name_or_unknown() -> Column:
    return fill_missing("customer_name", keyed.UNKNOWN_CUSTOMER).alias("customer_name")


def overdue_by_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all customers with a late return by their total days overdue."""
    days_overdue = when(
        col("returned_overdue"), col("borrow_duration") - col("max_borrow_days")
    )
    measures = {
        "loan_count": count("*"),
        "overdue_count": count(days_overdue),
        "days_overdue": F.sum(days_overdue),
        "worst_days": F.max(days_overdue),
    }
    overdue_customers = (
        drop_null_keys(loans, BORROWER_KEY)
        .groupBy(BORROWER_KEY)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .filter(col("overdue_count") > 0)
    )
    with_names = overdue_customers.join(
        keyed.customer_names(customers), BORROWER_KEY, "left"
    ).select(BORROWER_KEY, _name_or_unknown(), *measures)
    return with_descending_rank(
        with_names, "days_overdue", BORROWER_KEY, "overdue_rank"
    )


def open_loans_past_due(
    loans: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Return the open loans that are past due on ``report_date``.

    The overdue flag misses these because they have no return date. A loan is excluded if another
    row with the same id and checkout date records a return.
    """
    join_keys = ["book_pk", "book_checkout_date"]
    days_late = duration_days("book_checkout_date", lit(report_date)) - col(
        "max_borrow_days"
    )
    columns = ["book_pk", "book_name", "book_checkout_date", BORROWER_KEY]
    open_loans = loans.filter("still_out").select(
        *columns, days_late.alias("days_late")
    )
    past_due = materialize(open_loans.filter(col("days_late") > 0), "past-due")
    # Few loans are past due, so pre-filter the returns with a semi join on those ids.
    returns = lookup_join(
        loans.filter(~col("still_out")).select(*join_keys),
        past_due.select("book_pk").distinct(),
        "book_pk",
        "left_semi",
    )
    unreturned = lookup_join(past_due, returns.distinct(), join_keys, "left_anti")
    with_names = lookup_join(
        unreturned, keyed.customer_names(customers), BORROWER_KEY, probe=past_due
    )
    return with_names.select(*columns, _name_or_unknown(), "days_late")


def peak_loans_per_customer(loans: DataFrame) -> DataFrame:
    """Return each customer's peak number of concurrent loans and the date it was first reached."""
    valid_loans = keyed.completed_or_open_loans(loans, BORROWER_KEY)
    peaks = compute_peak_overlap(
        valid_loans, BORROWER_KEY, "book_checkout_date", "book_returned_date"
    )
    return peaks.withColumnsRenamed({"peak": "peak_loans", "peak_day": "peak_date"})


def renewal_chains(loans: DataFrame) -> DataFrame:
    """Merge a customer's back-to-back or overlapping loans of one title into renewal chains."""
    group_keys = [BORROWER_KEY, "title"]
    completed = keyed.completed_loans(loans, *group_keys).select(
        *group_keys, "book_checkout_date", "book_returned_date", "book_pk"
    )
    completed = materialize(completed, "completed-loans")
    chains = merge_overlapping_intervals(
        completed, group_keys, "book_checkout_date", "book_returned_date"
    )
    renewals = materialize_unless_small(chains.filter(col("chain_starts") > 1))
    return (
        lookup_join(completed, renewals, [*group_keys, "book_checkout_date"], "inner")
        .groupBy(
            *group_keys,
            col("chain_start").alias("start_date"),
            col("chain_end").alias("end_date"),
            duration_days("chain_start", "chain_end").alias("days_held"),
        )
        .agg(count_distinct("book_pk").alias("loan_count"))
    )


def dormant_customers(loans: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Find registered customers with no checkout in ``year``, including any who never borrowed."""
    checkout_date = col("book_checkout_date")
    activity = (
        drop_null_keys(loans, BORROWER_KEY)
        .groupBy(BORROWER_KEY)
        .agg(
            count("*").alias("loan_count"),
            F.max(when(F.year(checkout_date) < year, checkout_date)).alias(
                "last_checkout_date"
            ),
            count_if(F.year(checkout_date) == year).alias("recent_loans"),
        )
    )
    return (
        keyed.customer_names(customers)
        .join(activity, BORROWER_KEY, "left")
        .fillna(0, ["loan_count", "recent_loans"])
        .filter(col("recent_loans") == 0)
        .drop("recent_loans")
        .withColumnRenamed(BORROWER_KEY, "customer_pk")
    )


def cohort_retention(loans: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first checkout month."""
    active_months = (
        drop_null_keys(loans, BORROWER_KEY, "book_checkout_date")
        .select(BORROWER_KEY, month_number("book_checkout_date").alias("month"))
        .distinct()
    )
    cohort_activity = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(BORROWER_KEY))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).cast("long").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )
