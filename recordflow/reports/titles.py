"""Title reports. Titles are normalized for case and whitespace before grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from recordflow.functions.dates import month_label, month_number
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.cooccurrence import find_frequent_pairs
from recordflow.operators.joins import lookup_join, join_lookups
from recordflow.operators.sizing import materialize_unless_small
from recordflow.operators.summaries import top_per_group
from recordflow.workspace import materialize


def title_circulation(loans: DataFrame) -> DataFrame:
    """Return each title's most frequent spelling, loan, borrower and overdue counts and date range."""
    spelling = col("book_name")
    borrower = col("book_customer_fk")
    pre_aggregated = (
        drop_null_keys(loans, "title")
        .groupingSets(
            [["title", spelling], ["title", borrower]], "title", spelling, borrower
        )
        .agg(
            count("*").alias("loans"),
            count_if("returned_overdue").alias("overdue"),
            F.min("book_checkout_date").alias("first_checkout"),
            F.max("book_returned_date").alias("last_return"),
        )
    )
    # Both grouping sets cover every loan, so sum only the spelling rows to avoid double counting.
    is_spelling_row = spelling.isNotNull()
    top_spelling = min_by(
        spelling, when(is_spelling_row, struct(-col("loans"), spelling))
    )
    return pre_aggregated.groupBy("title").agg(
        top_spelling.alias("usual_spelling"),
        F.sum(when(is_spelling_row, col("loans"))).alias("loan_count"),
        count(borrower).alias("borrower_count"),
        F.sum(when(is_spelling_row, col("overdue"))).alias("overdue_count"),
        F.min("first_checkout").alias("first_checkout_date"),
        F.max("last_return").alias("last_return_date"),
    )


def top_titles_per_month(loans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` most borrowed titles with their overall rank the month before.

    To avoid ranking every title, a top title's previous rank is computed by counting the titles
    that sorted at or above it.
    """
    counts = (
        drop_null_keys(loans, "book_checkout_date", "title")
        .groupBy(month_number("book_checkout_date").alias("month"), "title")
        .agg(count("*").alias("loan_count"))
    )
    counts = materialize(counts, "title-months")
    top_titles = top_per_group(
        counts, ["month"], [desc("loan_count"), asc("title")], top_n
    )
    top_titles = materialize(top_titles, "title-chart")
    sort_key = struct((-col("loan_count")).alias("fewer_loans"), "title")
    previous_month = counts.select(
        (col("month") + 1).alias("month"), sort_key.alias("standing")
    )

    previous_titles = previous_month.withColumn("title", col("standing.title"))
    matched_titles = lookup_join(
        previous_titles, top_titles, ["month", "title"], "inner"
    )
    titles_to_rank = matched_titles.select(
        "month", "place", col("standing").alias("own_standing")
    )
    previous_ranks = (
        lookup_join(
            previous_month, materialize_unless_small(titles_to_rank), "month", "inner"
        )
        .filter(col("standing") <= col("own_standing"))
        .groupBy("month", "place")
        .agg(count("*").alias("previous_place"))
    )
    return top_titles.join(previous_ranks, ["month", "place"], "left").select(
        month_label("month").alias("checkout_month"),
        "place",
        "title",
        "loan_count",
        "previous_place",
    )


def titles_borrowed_together(
    loans: DataFrame, min_customers: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find pairs of titles frequently borrowed by the same customers, and compute their lift.

    A pair needs at least ``min_customers`` customers and ``1 / support_divisor`` of all borrowers.
    """
    customer_titles = drop_null_keys(loans, "book_customer_fk", "title").select(
        col("book_customer_fk").alias("basket"), "title"
    )
    customer_titles = materialize(customer_titles.distinct(), "borrowed")
    customer_count = customer_titles.select("basket").distinct().count()
    min_support = max(min_customers, -(-customer_count // support_divisor))

    # A pair's support cannot exceed that of either title, so prune infrequent titles first.
    # Item ids are assigned in title order, so each pair is also ordered by title.
    titles = (
        customer_titles.groupBy("title")
        .count()
        .filter(col("count") >= min_support)
        .sort("title")
    )
    titles = materialize(
        titles.withColumn("item", monotonically_increasing_id()), "titles"
    )
    basket_items = lookup_join(customer_titles, titles, "title", "inner").select(
        "basket", "item"
    )
    pairs = find_frequent_pairs(materialize(basket_items, "entries"), min_support)

    pairs = join_lookups(
        materialize(pairs.withColumnRenamed("count", "both_count"), "title-pairs"),
        {
            f"item_{side}": titles.toDF(
                f"title_{side}", f"{side}_count", f"item_{side}"
            )
            for side in "ab"
        },
    )
    support_product = col("a_count").cast("double") * col("b_count")
    lift = col("both_count").cast("double") * customer_count / support_product
    return pairs.select(
        "title_a", "title_b", "both_count", "a_count", "b_count", lift.alias("lift")
    )
