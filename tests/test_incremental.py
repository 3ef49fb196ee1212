"""Tests for incremental loads: late-arriving data, idempotent reruns and crash recovery."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest

from recordflow.incremental import loan_tables
from recordflow.incremental.customer_names import NameHistory
from recordflow.incremental.delivery_checks import DeliveryAudit
from recordflow.incremental.month_folders import MonthPartitionedTable
from recordflow.plans.keyed import loans_per_customer, typed_customers, typed_loans
from recordflow.quality import duplicates, quarantine
from recordflow.sinks import table_group
from recordflow.sinks.warehouse import Warehouse
from recordflow.sources.deliveries import DayRange
from tests.support import (
    NO_BROADCAST,
    SMALL_RANGES,
    to_multiset,
    make_df,
    january_timestamp,
    loan,
    settings,
    crash_before_commit,
    to_tuples,
    unreadable_unless,
)


def days(start_day: int, end_day: int) -> DayRange:
    return DayRange(date(2025, 1, start_day), date(2025, 1, end_day))


def test_deliveries_upsert_loans_and_update_summary(spark, tmp_path):
    extract_df = make_df(
        spark, "loans_raw", [loan("1"), loan("1"), loan("2", customer="3")]
    )
    customers_df = make_df(
        spark, "customers_raw", [("1", "Ann"), ("2", "Bo"), ("3", "Cy")]
    )
    deliveries_df = make_df(
        spark,
        "loan_deliveries",
        [
            (
                10,
                january_timestamp(2),
                january_timestamp(2),
                *loan("1.0", back="02/01/2025", customer="2"),
            ),
            (11, january_timestamp(2), january_timestamp(2), *loan("L-1")),
            (
                12,
                january_timestamp(1),
                january_timestamp(5),
                *loan("1", title="Late and Older"),
            ),
        ],
    )

    def open_store() -> loan_tables.LoanTables:
        store = loan_tables.LoanTables(spark, str(tmp_path))
        store.create(extract_df, customers_df)
        return store

    with crash_before_commit():
        open_store()
    store = open_store()
    with crash_before_commit():
        store.apply(deliveries_df, days(1, 3))
    assert sorted(row[:3] for row in to_tuples(open_store().summary())) == [
        (1, "Ann", 2),
        (3, "Cy", 1),
    ]

    for day_range in (days(1, 3), days(4, 6), days(1, 6)):
        open_store().apply(deliveries_df, day_range)
    checkout_date = date(2025, 1, 1)
    assert sorted(to_tuples(store.loans())) == [
        (1, "Low Tide", checkout_date, date(2025, 1, 2), "2 weeks", 2, 10),
        (2, "Low Tide", checkout_date, None, "2 weeks", 3, None),
    ]
    assert sorted(row[:3] for row in to_tuples(store.summary())) == [
        (2, "Bo", 1),
        (3, "Cy", 1),
    ]
    assert [
        row[0] for row in to_tuples(store.tables.read(loan_tables.QUARANTINE_TABLE))
    ] == [11]


def test_summary_stays_consistent_with_loans_across_incremental_runs(spark, tmp_path):
    customers_df = make_df(
        spark, "customers_raw", [("1", "Ann"), ("2", "Bo"), ("3", "Cy")]
    )
    loans_by_day = {
        day: loan("6", back=f"{20 - day}/01/2025", customer="3") for day in range(2, 17)
    }
    loans_by_day |= {1: loan("5", customer="1"), 17: loan("5", customer="2")}
    rows = [
        (day, january_timestamp(day), january_timestamp(day), *row)
        for day, row in loans_by_day.items()
    ]
    store = loan_tables.LoanTables(spark, str(tmp_path))
    store.create(make_df(spark, "loans_raw", []), customers_df)
    for day in range(1, 18):
        store.apply(make_df(spark, "loan_deliveries", rows), days(day, day))
        expected = [(2, "Bo", 1, date(2025, 1, 1), None)]
        if day < 17:
            expected = [(1, "Ann", 1, date(2025, 1, 1), None)]
        if day > 1:
            expected.append(
                (3, "Cy", 1, date(2025, 1, 1), date(2025, 1, 20 - min(day, 16)))
            )
        assert sorted(to_tuples(store.summary())) == expected
    assert to_multiset(
        loans_per_customer(store.loans(), typed_customers(customers_df))
    ) == to_multiset(expected)


def test_single_row_upsert_reads_only_affected_key_ranges(spark, tmp_path):
    extract_df = make_df(
        spark, "loans_raw", [loan(str(n), customer=str(n)) for n in range(200)]
    )
    customers_df = make_df(
        spark, "customers_raw", [(str(n), f"Reader {n}") for n in range(200)]
    )
    reassigned_loan = (
        1,
        january_timestamp(1),
        january_timestamp(1),
        *loan("7", customer="150"),
    )
    with settings(spark, SMALL_RANGES):
        store = loan_tables.LoanTables(spark, str(tmp_path))
    store.create(extract_df, customers_df)

    def is_affected(row: dict) -> bool:
        return row.get("book_pk") == 7 or row.get("customer_pk") in (7, 150)

    with unreadable_unless(tmp_path, is_affected):
        store.apply(make_df(spark, "loan_deliveries", [reassigned_loan]), days(1, 1))
    counts = {row[0]: row[2] for row in to_tuples(store.summary())}
    assert counts == {n: 1 + (n == 150) for n in range(200) if n != 7}


def test_extract_and_customer_history_are_not_copied_to_temp_tables(spark, tmp_path):
    extract_rows = [loan(str(n), out=f"01/01/{1900 + n}") for n in range(100)]
    reassigned_loan = (
        1,
        january_timestamp(1),
        january_timestamp(1),
        *loan("0", customer="2"),
    )
    temporary_table = table_group.temporary_table
    temp_row_counts = []

    @contextmanager
    def spy_temporary_table(df, label):
        with temporary_table(df, label) as temp_df:
            temp_row_counts.append(temp_df.count())
            yield temp_df

    with settings(spark, SMALL_RANGES | NO_BROADCAST):
        store = loan_tables.LoanTables(spark, str(tmp_path))
        with patch.object(table_group, "temporary_table", spy_temporary_table):
            customers_df = make_df(spark, "customers_raw", [("1", "Ann"), ("2", "Bo")])
            store.create(make_df(spark, "loans_raw", extract_rows), customers_df)
            store.apply(
                make_df(spark, "loan_deliveries", [reassigned_loan]), days(1, 1)
            )
    assert max(temp_row_counts) <= 4 and store.loans().count() == 100
    assert sorted(to_tuples(store.summary())) == [
        (1, "Ann", 99, date(1901, 1, 1), None),
        (2, "Bo", 1, date(2025, 1, 1), None),
    ]


def test_month_refresh_skips_unchanged_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    table = MonthPartitionedTable(spark, str(tmp_path))
    checkouts = {
        "1": "01/10/2024",
        "2": "01/11/2024",
        "3": "01/12/2024",
        "4": "02/12/2024",
    }
    extract_rows = [loan(loan_id, out=day) for loan_id, day in checkouts.items()]
    table.create(make_df(spark, "loans_raw", extract_rows))
    deliveries_df = make_df(
        spark,
        "loan_deliveries",
        [
            (1, january_timestamp(1), january_timestamp(1), *loan("2", out="never")),
            (
                2,
                january_timestamp(1),
                january_timestamp(1),
                *loan("3", out="05/12/2024"),
            ),
        ],
    )

    def get_october_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("checkout_month=2024-10/*")
        }

    def crash_during_december_overwrite(self, months, df):
        df.drop("checkout_month").limit(0).write.parquet(
            f"{tmp_path}/checkout_month=2024-12", "overwrite"
        )
        raise InterruptedError

    original_mtimes = get_october_mtimes()
    with patch.object(MonthPartitionedTable, "_apply", crash_during_december_overwrite):
        with pytest.raises(InterruptedError):
            table.refresh(deliveries_df, "first")
    for _ in range(2):
        assert sorted(to_tuples(table.refresh(deliveries_df, "first"))) == [
            ("2024-10", 1, 0, 0, 1, False),
            ("2024-11", 1, 1, 0, 0, True),
            ("2024-12", 2, 1, 1, 2, True),
            ("unknown", 0, 0, 1, 1, True),
        ]
    rows_after_first_refresh = to_multiset(table.read())
    table.refresh(deliveries_df, "again")
    assert to_multiset(table.read()) == rows_after_first_refresh
    assert original_mtimes and get_october_mtimes() == original_mtimes


def test_month_refresh_completes_interrupted_run_and_ignores_stale_rows(
    spark, tmp_path
):
    def make_delivery(row_id: int, export_day: int, title: str):
        row = (
            row_id,
            january_timestamp(export_day),
            january_timestamp(9),
            *loan("1", title),
        )
        return make_df(spark, "loan_deliveries", [row])

    table = MonthPartitionedTable(spark, str(tmp_path))
    table.create(make_df(spark, "loans_raw", [loan("1"), loan("2")]))
    with patch.object(MonthPartitionedTable, "_apply", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            table.refresh(make_delivery(1, 5, "Newer"), "first")
    assert not table.refresh(make_delivery(2, 4, "Older"), "second").first().rewritten
    assert sorted(row[:2] for row in to_tuples(table.read())) == [
        (1, "Newer"),
        (2, "Low Tide"),
    ]
    assert (
        table.refresh(make_delivery(3, 6, "Under a Used Name"), "second")
        .first()
        .rewritten
    )


def test_late_row_turns_noop_name_update_into_new_version(spark, tmp_path):
    deliveries_df = make_df(
        spark,
        "customer_deliveries",
        [
            (1, january_timestamp(3), january_timestamp(3), "1", "Ann"),
            (2, january_timestamp(2), january_timestamp(9), "1", "Anna"),
        ],
    )
    store = NameHistory(spark, str(tmp_path))
    store.create(make_df(spark, "customers_raw", [("1", "Ann"), ("1", "Zed")]))
    store.apply(deliveries_df, days(1, 5))
    with crash_before_commit():
        store.apply(deliveries_df, days(6, 9))
    assert to_tuples(store.history()) == [(1, 1, "Ann", None, None)]
    for _ in range(2):
        NameHistory(spark, str(tmp_path)).apply(deliveries_df, days(6, 9))
    assert sorted(to_tuples(store.history())) == [
        (1, 1, "Ann", None, january_timestamp(2)),
        (1, 2, "Anna", january_timestamp(2), january_timestamp(3)),
        (1, 3, "Ann", january_timestamp(3), None),
    ]


def test_audit_rerun_overwrites_only_that_days_entries(spark, tmp_path):
    rows = [
        (n, None, january_timestamp(day), *loan(str(n)))
        for n, day in enumerate([1, 2, 2])
    ]
    store = DeliveryAudit(spark, str(tmp_path / "audit"))
    assert store.entries().count() == 0
    store.audit(make_df(spark, "loan_deliveries", rows[:2]), days(1, 2))
    store.audit(make_df(spark, "loan_deliveries", rows), days(2, 3))
    entries = to_tuples(store.entries())
    assert len(entries) == 10
    assert {day.day: count for day, step, *_, count in entries if step == 1} == {
        1: 1,
        2: 2,
    }


def test_deduplication_and_quarantine_account_for_all_rows(spark):
    rows = [
        loan("1"),
        loan("1", back="02/01/2025"),
        loan("1", back="02/01/2025"),
        loan("2"),
    ]
    raw_df = make_df(spark, "loans_raw", [*rows, loan("x", customer="9"), (None,) * 6])
    customers_df = typed_customers(make_df(spark, "customers_raw", [("1", None)]))
    warehouse = Warehouse.scratch(spark)

    duplicates.deduplicate_loans(typed_loans(raw_df), warehouse)
    deduplicated_df = warehouse.load(duplicates.DEDUPLICATED_TABLE).drop("key_rows")
    assert deduplicated_df.count() == 2
    assert to_multiset(deduplicated_df) + to_multiset(
        warehouse.load(duplicates.DISCARDED_TABLE)
    ) == to_multiset(typed_loans(raw_df))

    reason_counts = quarantine.quarantine_loans(raw_df, customers_df, warehouse)
    assert reason_counts == {
        "repeated_id": 3,
        "bad_id": 1,
        "unknown_customer": 1,
        "empty_row": 1,
    }
    assert [row[0] for row in to_tuples(warehouse.load(quarantine.ACCEPTED_TABLE))] == [
        2
    ]
    assert warehouse.load(quarantine.QUARANTINE_TABLE).count() == 5
