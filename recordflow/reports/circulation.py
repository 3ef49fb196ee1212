"""Reports on loan volume and duration over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from recordflow.functions.dates import duration_days, month_label, year_label
from recordflow.operators.keys import total
from recordflow.operators.summaries import histogram_percentiles
from recordflow.plans.keyed import completed_loans, completed_or_open_loans


def monthly_circulation(loans: DataFrame) -> DataFrame:
    """Count loans, borrowers, titles, overdue returns and date errors by month, year and overall.

    A single scan pre-aggregates the loans into three grouping sets: (year, month), (year, borrower)
    and (year, title), each with a bitmask of active months. Only these aggregates, not the
    individual loans, are exploded across the reporting periods.
    """
    borrower, title, year, month = map(
        col, ["book_customer_fk", "title", "year", "month"]
    )
    completed_days = when(col("borrow_duration") >= 0, col("borrow_duration"))
    measures = {
        "loan_count": count("*"),
        "overdue_count": count_if("returned_overdue"),
        "reversed_count": count_if("returned_before_checkout"),
        "completed_count": count(completed_days),
        "completed_days": F.sum(completed_days),
    }
    checkout_month = coalesce(F.month("book_checkout_date") - 1, lit(0))
    pre_aggregated = (
        loans.withColumns(
            {"year": F.year("book_checkout_date"), "month": checkout_month}
        )
        .withColumn("month_bit", F.expr("shiftleft(1, month)"))
        .groupingSets(
            [[year, month], [year, borrower], [year, title]],
            year,
            month,
            borrower,
            title,
        )
        .agg(
            bit_or("month_bit").alias("months"),
            *(
                when(month.isNotNull(), expr).alias(name)
                for name, expr in measures.items()
            ),
        )
    )

    # Slots 0 to 11 are months, 12 is the yearly subtotal and 13 is the grand total. A borrower or
    # title can only repeat in the grand total, so only that slot keeps them as grouping keys.
    slot = col("slot")
    is_year_total = slot == 12
    is_grand_total = slot == 13
    slot_totals = (
        pre_aggregated.withColumn("slot", explode(sequence(lit(0), lit(13))))
        .filter(
            (getbit("months", slot) == 1)
            | (is_year_total & year.isNotNull())
            | is_grand_total
        )
        .groupBy(
            slot,
            when(~is_grand_total, year).alias("year"),
            when(is_grand_total, borrower),
            when(is_grand_total, title),
        )
        .agg(
            count(borrower).alias("borrowers"),
            count(title).alias("titles"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )

    def count_distinct(count_col: str) -> Column:
        return F.sum(
            when(is_grand_total, least(count_col, lit(1))).otherwise(col(count_col))
        )

    period = when(is_grand_total, "all").when(is_year_total, year_label(year * 12))
    period = period.otherwise(month_label(year * 12 + slot))
    return slot_totals.groupBy(period.alias("checkout_period")).agg(
        F.sum("loan_count").alias("loan_count"),
        count_distinct("borrowers").alias("borrower_count"),
        count_distinct("titles").alias("title_count"),
        F.sum("overdue_count").alias("overdue_count"),
        F.sum("reversed_count").alias("reversed_count"),
        try_divide(F.sum("completed_days"), F.sum("completed_count")).alias(
            "mean_duration"
        ),
    )


def duration_percentiles(loans: DataFrame) -> DataFrame:
    """Compute exact loan duration percentiles and the overdue rate for each allowed loan period."""
    allowed_days = col("max_borrow_days")
    duration = col("borrow_duration")
    histogram = (
        completed_loans(loans, "max_borrow_days")
        .groupBy(allowed_days, duration)
        .count()
    )
    return histogram_percentiles(
        histogram,
        "max_borrow_days",
        "borrow_duration",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99},
        max_days=F.max(duration),
        overdue_share=total(when(duration > allowed_days, col("count")))
        / F.sum("count"),
    ).withColumnRenamed("count", "loan_count")


def daily_loans_out(loans: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count checkouts, returns and end-of-day open and past-due loans for each day in the range.

    Each loan produces at most four events instead of one row per day on loan. Events are aggregated
    by day, so the running-total window processes only one row per day.
    """
    day_count = (last_day - first_day).days + 1
    checkout_offset = duration_days(lit(first_day), "book_checkout_date")
    return_offset = duration_days(lit(first_day), "book_returned_date")
    allowed_days = col("max_borrow_days")
    overdue_offset = checkout_offset + when(allowed_days < 0, 0).otherwise(
        allowed_days + 1
    )
    becomes_overdue = return_offset.isNull() | (overdue_offset < return_offset)
    event_offsets = {
        "out": checkout_offset,
        "back": return_offset,
        "late": when(becomes_overdue, overdue_offset),
        "late_back": when(becomes_overdue, return_offset),
    }
    # Clamp events before the range to day -1, where they form the opening balance.
    events = (
        completed_or_open_loans(loans)
        .select(*(offset.alias(name) for name, offset in event_offsets.items()))
        .unpivot([], list(event_offsets), "event", "day")
        .filter(col("day") < day_count)
        .withColumn("day", greatest("day", lit(-1)))
    )
    calendar = loans.sparkSession.range(day_count, numPartitions=1).toDF("day")
    daily_counts = (
        events.unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(count_if(col("event") == name).alias(name) for name in event_offsets))
    )

    def running_balance(increment_col: str, decrement_col: str) -> Column:
        return F.sum(col(increment_col) - col(decrement_col)).over(
            Window.orderBy("day")
        )

    return daily_counts.select(
        date_add(lit(first_day), col("day").cast("int")).alias("calendar_date"),
        col("out").alias("checkout_count"),
        col("back").alias("return_count"),
        running_balance("out", "back").alias("on_loan"),
        running_balance("late", "late_back").alias("past_due"),
    ).filter(col("calendar_date") >= first_day)
