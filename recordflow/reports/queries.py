"""Entry points that run each circulation report on a directory of lending tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans.inputs import read_customers, read_loan_facts
from recordflow.reports import circulation, customers, titles
from recordflow.sources.schemas import EXTRACT_DATE


def monthly_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by checkout month, by year and overall.

    Borrowers and titles are counted exactly for each period, since distinct counts are not additive
    across months. Loans without a checkout date are grouped under ``unknown``.
    """
    return circulation.monthly_circulation(read_loan_facts(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan duration percentiles for each allowed loan period.

    The exact percentiles and the overdue rate show whether a loan period is realistic.
    """
    return circulation.duration_percentiles(read_loan_facts(spark, data_dir))


def daily_loans_out(
    spark: SparkSession, data_dir: str, last_day: date = EXTRACT_DATE, years: int = 3
) -> DataFrame:
    """Count daily checkouts, returns, open and past-due loans in the last ``years`` calendar years.

    Unreturned books count as on loan; loans with invalid dates are excluded. Days without activity
    are included, so the series can be charted without gap filling.
    """
    first_day = date(last_day.year - years + 1, 1, 1)
    return circulation.daily_loans_out(
        read_loan_facts(spark, data_dir), first_day, last_day
    )


def overdue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by their total days overdue.

    Every customer with a late return is included, and ties share a rank.
    """
    loans = read_loan_facts(spark, data_dir)
    customers_df = read_customers(spark, data_dir)
    return customers.overdue_by_customer(loans, customers_df)


def open_loans_past_due(
    spark: SparkSession, data_dir: str, report_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the open loans that are past due, with their borrowers.

    The overdue flag requires a return date, so it misses these loans, which most need a reminder.
    """
    loans = read_loan_facts(spark, data_dir)
    customers_df = read_customers(spark, data_dir)
    return customers.open_loans_past_due(loans, customers_df, report_date)


def peak_loans_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak number of concurrent loans.

    This shows which customers a borrowing limit would affect. Loan intervals exclude the return date.
    """
    return customers.peak_loans_per_customer(read_loan_facts(spark, data_dir))


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renewal chains, where back-to-back loans keep a book out longer than any one loan shows.

    Loans with the same customer and title form a chain if their date ranges touch or overlap. Only
    chains with more than one distinct checkout date are returned.
    """
    return customers.renewal_chains(read_loan_facts(spark, data_dir))


def dormant_customers(
    spark: SparkSession, data_dir: str, year: int = EXTRACT_DATE.year
) -> DataFrame:
    """Find registered customers with no checkout in ``year``.

    Customers who never borrowed are included, although the customer summary has no row for them.
    """
    loans = read_loan_facts(spark, data_dir)
    customers_df = read_customers(spark, data_dir)
    return customers.dormant_customers(loans, customers_df, year)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of new borrowers.

    A cohort is all customers with the same first checkout month, and ``retention`` is the fraction
    of the cohort that is active ``months_since`` months later.
    """
    return customers.cohort_retention(read_loan_facts(spark, data_dir))


def title_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute circulation statistics per title.

    Spellings that differ only in case or whitespace are grouped together, and the most frequent is
    returned as ``usual_spelling``.
    """
    return titles.title_circulation(read_loan_facts(spark, data_dir))


def top_titles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten most borrowed titles with their rank in the previous month.

    ``previous_place`` is the rank among all titles, not just the top ten, which helps identify
    trending titles.
    """
    return titles.top_titles_per_month(read_loan_facts(spark, data_dir))


def titles_borrowed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of titles frequently borrowed by the same customers.

    A ``lift`` above 1 means that more customers borrowed both than would be expected if the two
    titles were borrowed independently.
    """
    return titles.titles_borrowed_together(read_loan_facts(spark, data_dir))
