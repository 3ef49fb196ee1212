"""Star schema for dashboards: a narrow loan fact table with title, customer and date dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    greatest,
    least,
    lit,
    month,
    unix_date,
    weekday,
    year,
)

from recordflow.errors import PublishError
from recordflow.operators.joins import join_lookups
from recordflow.operators.ordering import with_row_index
from recordflow.plans.keyed import UNKNOWN_CUSTOMER
from recordflow.sinks.base import Sink
from recordflow.workspace import materialize, temporary_table

FACTS = "fact_loans"
TITLES = "dim_title"
CUSTOMERS = "dim_customer"
CALENDAR = "dim_calendar"

# Key of the unknown member in every dimension, referenced by facts whose source value is null.
NULL_KEY = 0

# Maps each foreign key in the fact table to the dimension table and column it references.
_FOREIGN_KEYS = {
    "title_key": (TITLES, "title_key"),
    "customer_key": (CUSTOMERS, "customer_key"),
    "checkout_key": (CALENDAR, "date_key"),
    "returned_key": (CALENDAR, "date_key"),
}
_MEASURES = ("borrow_duration", "returned_overdue", "returned_before_checkout")
_DATE_COLUMNS = ("book_checkout_date", "book_returned_date")


def save_star_schema(loans: DataFrame, customers: DataFrame, sink: Sink) -> None:
    """Overwrite the four tables in ``sink`` from ``loan_facts`` and typed ``customers``.

    Titles and customers get surrogate keys from 1 in natural key order; date keys are ``YYYYMMDD``.
    Borrowers missing from the customer extract still get a dimension row, and repeated customers
    are deduplicated, so joins neither drop nor duplicate loans. :func:`validate_star_schema`
    verifies this.
    """
    customer_pk = col("book_customer_fk").alias("customer_pk")
    projected_df = loans.select(
        "book_pk", "title", customer_pk, *_DATE_COLUMNS, *_MEASURES
    )
    with temporary_table(projected_df, "star-loans") as loans:
        dim_title = _with_surrogate_key(
            loans.select("title").dropna().distinct(), "title", "title_key"
        )
        dim_customer = (
            customers.unionByName(
                loans.select("customer_pk").dropna(), allowMissingColumns=True
            )
            .groupBy("customer_pk")
            .agg(F.min("customer_name").alias("customer_name"))
        )
        dim_customer = _with_surrogate_key(dim_customer, "customer_pk", "customer_key")
        sink.save(TITLES, _with_null_row(dim_title))
        sink.save(
            CUSTOMERS,
            _with_null_row(dim_customer).fillna({"customer_name": UNKNOWN_CUSTOMER}),
        )
        sink.save(CALENDAR, _with_null_row(_build_date_dimension(loans)))

        date_keys = dict(
            zip(("checkout_key", "returned_key"), map(_date_key, _DATE_COLUMNS))
        )
        facts = join_lookups(
            loans, {"title": dim_title, "customer_pk": dim_customer}
        ).withColumns(date_keys)
        facts = facts.select("book_pk", *_FOREIGN_KEYS, *_MEASURES)
        sink.save(FACTS, facts.fillna(NULL_KEY, list(_FOREIGN_KEYS)))
    validate_star_schema(sink)


def validate_star_schema(sink: Sink) -> None:
    """Raise :class:`PublishError` unless every foreign key matches exactly one dimension row."""
    fact_keys_df = sink.load(FACTS).unpivot([], list(_FOREIGN_KEYS), "role", "key")
    key_dfs = [fact_keys_df.withColumn("is_use", lit(True))]
    for role, (table, key) in _FOREIGN_KEYS.items():
        key_dfs.append(sink.load(table).select(lit(role), key, lit(False)))
    violation = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("role", "key")
        .agg(bool_or("is_use").alias("is_used"), count_if(~col("is_use")).alias("rows"))
        .filter("is_used AND rows != 1")
        .first()
    )
    if violation:
        raise PublishError(
            f"{violation.role} {violation.key} has {violation.rows} rows in its dimension"
        )


def read_denormalised_facts(sink: Sink) -> DataFrame:
    """Return the stored fact table joined to the title and customer dimensions."""
    dimensions = {"title_key": sink.load(TITLES), "customer_key": sink.load(CUSTOMERS)}
    return join_lookups(sink.load(FACTS), dimensions)


def _with_surrogate_key(
    dimension: DataFrame, order_col: str, key_col: str
) -> DataFrame:
    indexed_df = with_row_index(materialize(dimension, "members"), [order_col], key_col)
    return indexed_df.select((col(key_col) + 1).alias(key_col), *dimension.columns)


def _with_null_row(dimension: DataFrame) -> DataFrame:
    null_key_df = dimension.sparkSession.range(NULL_KEY, NULL_KEY + 1, numPartitions=1)
    return dimension.unionByName(
        null_key_df.toDF(dimension.columns[0]), allowMissingColumns=True
    )


def _date_key(day: str) -> Column:
    return (year(day) * 10_000 + month(day) * 100 + F.day(day)).cast("long")


def _build_date_dimension(loans: DataFrame) -> DataFrame:
    """Return one row per day in the range of loan dates. Mistyped years can make this large."""
    bounds = (
        unix_date(F.min(least(*_DATE_COLUMNS))),
        unix_date(F.max(greatest(*_DATE_COLUMNS))) + 1,
    )
    start, end = loans.agg(*bounds).first()
    days_df = loans.sparkSession.range(start or 0, end or 0)
    return days_df.select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    ).select(
        _date_key("day").alias("date_key"),
        col("day").alias("calendar_date"),
        year("day").alias("year"),
        month("day").alias("month"),
        (weekday("day") + 1).alias("iso_weekday"),
    )
