"""Streaming jobs produce the expected results across stops and restarts."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from recordflow.sources.replay import replay_as_stream
from recordflow.sources.tables import read_table
from recordflow.streaming import customers, loans
from recordflow.streaming.overdue_alerts import OverdueAlertFeed
from tests.support import (
    SMALL_RANGES,
    ask,
    make_df,
    january_timestamp,
    loan,
    settings,
    to_tuples,
    unreadable_unless,
)

JOBS = {
    "stream_loan_detail": (loans.LoanDetailFeed, "loan_deliveries"),
    "stream_loans_per_customer": (loans.CustomerSummaryFeed, "loans_raw"),
    "stream_audit_counts": (loans.AuditCountsFeed, "loan_deliveries"),
    "stream_drop_resent_rows": (loans.LoanDeduplicationFeed, "loan_deliveries"),
    "stream_return_matching": (loans.ReturnMatcher, "loan_deliveries"),
    "stream_customer_upsert": (customers.CustomerUpsertFeed, "customer_deliveries"),
    "stream_overdue_alerts": (OverdueAlertFeed, "loan_deliveries"),
}
SIDE_TABLES = {
    "stream_loan_detail": (loans.REJECTED, "delivered_rows WHERE book_pk IS NULL"),
    "stream_audit_counts": (
        loans.DIVERTED_TABLE,
        "delivered_rows WHERE exported_at IS NULL OR received_at > exported_at + INTERVAL 48 HOUR",
    ),
    "stream_customer_upsert": (
        customers.REJECTED_TABLE,
        "all_customer_rows WHERE row_id NOTNULL AND (customer_pk IS NULL OR customer_name IS NULL)",
    ),
}


@pytest.mark.parametrize(
    "job_class",
    [
        loans.AuditCountsFeed,
        loans.LoanDeduplicationFeed,
        loans.ReturnMatcher,
        OverdueAlertFeed,
    ],
)
def test_incremental_batch_does_not_read_unrelated_history(
    spark, tmp_path, monkeypatch, job_class
):
    def make_delivery(row_id: int) -> tuple:
        exported_at = january_timestamp(1) + timedelta(days=2 * row_id)
        return (
            row_id,
            exported_at,
            exported_at,
            *loan(str(row_id), out=f"{exported_at:%d/%m/%Y}", period="0 days"),
        )

    def is_recent(row: dict) -> bool:
        event_time = (
            row.get("hour_start")
            or row.get("exported_at")
            or make_delivery(row["book_pk"])[1]
        )
        return event_time >= make_delivery(58)[1]

    monkeypatch.setattr(loans, "_HOURS_PER_RANGE", 5)
    with settings(spark, SMALL_RANGES):
        job = job_class(spark, str(tmp_path))
    batches = [range(60), [60]]
    streams = replay_as_stream(
        [
            make_df(spark, "loan_deliveries", map(make_delivery, batch))
            for batch in batches
        ]
    )
    job.catch_up(next(streams))
    with unreadable_unless(tmp_path, is_recent):
        job.catch_up(next(streams))
    assert job.result().count() == (60 if job_class is OverdueAlertFeed else 61)


def test_alerts_are_emitted_at_day_close_without_further_input(spark, tmp_path):
    def make_delivery(row_id, day, hour, loan_id, return_date=None):
        return (
            row_id,
            january_timestamp(day, hour),
            january_timestamp(day, hour),
            *loan(loan_id, back=return_date, period="1 day"),
        )

    batches = [
        [
            make_delivery(1, 1, 9, "1"),
            make_delivery(2, 1, 9, "2"),
            make_delivery(3, 3, 9, "no id"),
        ],
        [],
        [make_delivery(4, 3, 17, "2", return_date="03/01/2025")],
        [
            make_delivery(5, 8, 9, "1", return_date="08/01/2025"),
            make_delivery(6, 8, 9, "3"),
        ],
    ]
    job = OverdueAlertFeed(spark, str(tmp_path))
    alert_snapshots = []
    for stream in replay_as_stream(
        [make_df(spark, "loan_deliveries", rows) for rows in batches]
    ):
        job.catch_up(stream)
        alert_snapshots.append(to_tuples(job.result()))
    first_alert = (1, date(2025, 1, 3), 1, 1, 1)
    assert alert_snapshots == [[], [], [], [first_alert]]
    for _ in range(2):
        job.close_day(date(2025, 1, 8))
    assert sorted(to_tuples(job.result())) == [
        first_alert,
        (3, date(2025, 1, 8), 6, 1, 6),
    ]


def test_late_arriving_row_triggers_alert_on_first_open_day(spark, tmp_path):
    deliveries = [
        (n, january_timestamp(1), january_timestamp(1), *loan(str(n), period="1 day"))
        for n in (1, 2)
    ]
    job = OverdueAlertFeed(spark, str(tmp_path))
    streams = replay_as_stream(
        [make_df(spark, "loan_deliveries", [row]) for row in deliveries]
    )
    for stream, day_to_close in zip(streams, [5, 9]):
        job.catch_up(stream)
        job.close_day(date(2025, 1, day_to_close))
    assert {row[0]: row[1].day for row in to_tuples(job.result())} == {1: 3, 2: 6}


def test_running_query_processes_new_batches(spark, tmp_path):
    deliveries = [
        (1, january_timestamp(2), january_timestamp(2), *loan("1", back="x")),
        (2, january_timestamp(1), january_timestamp(3), *loan("1")),
    ]
    streams = replay_as_stream(
        [make_df(spark, "loan_deliveries", [row]) for row in deliveries]
    )
    job = loans.ReturnMatcher(spark, str(tmp_path))
    query = job.start(next(streams), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().first().status == "no_checkout"
        next(streams)
        query.processAllAvailable()
        assert to_tuples(job.result()) == [
            (1, january_timestamp(1), january_timestamp(2), "matched")
        ]
    finally:
        query.stop()
