"""Alerts for loans that pass their due date without being returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    unix_date,
    when,
)

from recordflow.operators.keys import get_latest_per_key
from recordflow.plans.keyed import loan_facts
from recordflow.sources.schemas import VERSION_ORDER
from recordflow.streaming.feed_job import FeedJob
from recordflow.workspace import temporary_table

ALERTS_TABLE = "overdue_alerts"
VERSIONS_TABLE = "loan_versions"
PENDING_TABLE = "pending_loans"

# Dates are represented as days since the Unix epoch, because a mistyped loan period can put a due
# date millions of years away.
_EPOCH = date(1970, 1, 1)
_MIN_DAY_SENTINEL = (date.min - _EPOCH).days - 1
_CLOSED_DAY = "closed_day"
_DAYS_PER_RANGE = 31


def _received_day() -> Column:
    return unix_date(col("received_at").cast("date"))


def _loan_versions(deliveries: DataFrame, first_open_day: int) -> DataFrame:
    """Return each loan version with its ``received_day``, ``due_day`` and ``alert_day``.

    The last two are null if the book has been returned or its due date is unknown.
    """
    due_day = unix_date("book_checkout_date") + col("max_borrow_days")
    alert_day = greatest("received_day", col("due_day") + 1)
    return (
        loan_facts(deliveries, keep=[*VERSION_ORDER, "received_at"])
        .select(
            "book_pk",
            *VERSION_ORDER,
            "book_customer_fk",
            greatest(_received_day(), lit(first_open_day)).alias("received_day"),
            when(col("still_out"), due_day).alias("due_day"),
        )
        .withColumn("alert_day", when(col("due_day").isNotNull(), alert_day))
    )


def _first_alerts(versions: DataFrame) -> DataFrame:
    """Return each loan's earliest version that was still current at the end of its alert day.

    Versions are deduplicated to one per loan and received day before the window sort.
    """
    loan_window = Window.partitionBy("book_pk")
    latest_first_window = loan_window.orderBy(
        *map(desc_nulls_last, VERSION_ORDER), "received_day"
    )
    newer_versions_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        get_latest_per_key(versions, ["book_pk", "received_day"], VERSION_ORDER)
        .withColumn("overtaken_on", F.min("received_day").over(newer_versions_window))
        .filter(
            "alert_day IS NOT NULL AND (overtaken_on IS NULL OR alert_day < overtaken_on)"
        )
        .withColumn("occasion", row_number().over(loan_window.orderBy("alert_day")))
        .filter(col("occasion") == 1)
    )


class OverdueAlertFeed(FeedJob):
    """Emits one alert per loan, for the first day that ends with it known to be overdue and unreturned.

    A day is closed when a row for a later day is seen, or by :meth:`close_day`; a late row for a
    closed day is treated as received on the first open day. Alerts fire even if no further rows
    arrive for the loan, and later rows neither retract nor duplicate them.

    Versions are keyed by loan id and pending loans by alert day. When days close, only the loans
    pending for those days are re-evaluated.
    """

    def store(self, batch: DataFrame) -> None:
        with temporary_table(
            _loan_versions(batch, self._first_open_day()), "versions"
        ) as versions:
            self.tables.replace_keys(
                VERSIONS_TABLE, self.with_stored(VERSIONS_TABLE, versions), "book_pk"
            )
            pending = self.with_stored(
                PENDING_TABLE, versions.select("alert_day", "book_pk").dropna()
            )
            self.tables.replace_keys(
                PENDING_TABLE,
                pending.distinct(),
                "alert_day",
                keys_per_range=_DAYS_PER_RANGE,
            )
        (latest_day,) = batch.agg(F.max(_received_day())).first()
        self._close_up_to(_MIN_DAY_SENTINEL if latest_day is None else latest_day - 1)

    def close_day(self, day: date) -> None:
        """Mark the input as complete through ``day``. Call only while the stream is stopped."""
        with self.tables.commit():
            self._close_up_to((day - _EPOCH).days)

    def result(self) -> DataFrame:
        return self.tables.read(ALERTS_TABLE)

    def _first_open_day(self) -> int:
        return self.tables.note(_CLOSED_DAY, _MIN_DAY_SENTINEL) + 1

    def _close_up_to(self, last_day: int) -> None:
        first_day = self._first_open_day()
        if last_day < first_day and self.tables.exists(ALERTS_TABLE):
            return
        is_alert_due = col("alert_day").between(first_day, last_day)
        pending = self.tables.read_between(PENDING_TABLE, first_day, last_day)
        alerts = _first_alerts(self.tables.read(VERSIONS_TABLE, pending)).filter(
            is_alert_due
        )
        self.tables.append(
            ALERTS_TABLE,
            alerts.select(
                "book_pk",
                date_from_unix_date(col("alert_day").cast("int")).alias("alert_date"),
                "row_id",
                "book_customer_fk",
                (col("alert_day") - col("due_day")).alias("days_late"),
            ),
        )
        self.tables.set_note(_CLOSED_DAY, last_day)
