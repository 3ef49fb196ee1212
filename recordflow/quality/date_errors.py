"""Detect dates that parse but are implausible, and propose repairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, day, lit, month, struct, when, year

from recordflow.functions.dates import date_or_null, duration_days
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.ordering import with_sliding_median

MAX_REPAIRED_DURATION_DAYS = 60


def find_checkout_date_outliers(
    loans: DataFrame, radius: int = 10, tolerance_days: int = 120
) -> DataFrame:
    """Find checkout dates far from the median for neighbouring loan ids, e.g. from a wrong year.

    Loan ids are issued sequentially, so the ``radius`` distinct (id, date) pairs on each side of
    a pair give its expected checkout date.
    """
    pair_cols = ["book_pk", "book_checkout_date"]
    pairs = drop_null_keys(loans, "book_checkout_date").select(*pair_cols).distinct()
    medians = with_sliding_median(
        pairs, pair_cols, "book_checkout_date", radius, "typical_date"
    )
    deviation_days = duration_days("typical_date", "book_checkout_date")
    return medians.withColumn("days_off", deviation_days).filter(
        F.abs("days_off") > tolerance_days
    )


def propose_date_repair(
    extract_date: date, max_days: int = MAX_REPAIRED_DURATION_DAYS
) -> Column:
    """Return the first plausible fix for one date entry error, as ``repair``, ``start`` and ``end``.

    The repaired loan must last 0 to ``max_days`` days and end on or before ``extract_date``.
    """
    checkout = col("book_checkout_date")
    returned = col("book_returned_date")

    def swap_day_month(date_col: Column) -> Column:
        return date_or_null(year(date_col), day(date_col), month(date_col))

    def replace_year(date_col: Column, reference_date: Column) -> Column:
        return date_or_null(year(reference_date), month(date_col), day(date_col))

    def propose_if_plausible(repair: str, start: Column, end: Column) -> Column:
        is_plausible = duration_days(start, end).between(0, max_days) & (
            end <= extract_date
        )
        proposal = struct(
            lit(repair).alias("repair"), start.alias("start"), end.alias("end")
        )
        return when(is_plausible, proposal)

    return coalesce(
        propose_if_plausible("swap_checkout", swap_day_month(checkout), returned),
        propose_if_plausible("swap_return", checkout, swap_day_month(returned)),
        propose_if_plausible(
            "checkout_year", replace_year(checkout, returned), returned
        ),
        propose_if_plausible("return_year", checkout, replace_year(returned, checkout)),
    )


def date_error_repairs(
    loans: DataFrame, extract_date: date, max_days: int = MAX_REPAIRED_DURATION_DAYS
) -> DataFrame:
    """List loans returned before checkout, with the fix from :func:`propose_date_repair`, if any."""
    checkout = col("book_checkout_date")
    returned = col("book_returned_date")
    return (
        drop_null_keys(loans, "book_checkout_date", "book_returned_date")
        .filter(returned < checkout)
        .withColumn("proposal", propose_date_repair(extract_date, max_days))
        .select(
            "book_pk",
            checkout,
            returned,
            coalesce("proposal.repair", lit("none")).alias("repair"),
            col("proposal.start").alias("proposed_checkout_date"),
            col("proposal.end").alias("proposed_returned_date"),
        )
    )
