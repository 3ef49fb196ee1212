"""Test reading CSV extracts and replaying archived tables."""

from __future__ import annotations

import csv
import random
from datetime import date

import pytest
from recordflow.sources import replay
from recordflow.sources.deliveries import DayRange
from recordflow.sources.tables import read_table
from tests.support import to_multiset, make_df, january_timestamp, settings

READ_OPTION_CASES = [{}, {"max_task_bytes": 1}]


def split_size_settings(size_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


@pytest.mark.parametrize(
    ("days", "expected"),
    [([], []), ([3], [(3, 3)]), ([1, 7], [(1, 2), (3, 4), (5, 7)])],
)
def test_day_ranges_cover_all_received_days(spark, days, expected):
    deliveries_df = make_df(
        spark,
        "received_at timestamp_ntz",
        [(january_timestamp(day, 23),) for day in days],
    )
    day_ranges = replay.received_day_ranges(deliveries_df)
    assert [
        (day_range.first.day, day_range.last.day) for day_range in day_ranges
    ] == expected
    assert sum(
        batch_df.count() for batch_df in replay.split_by_received_day(deliveries_df)
    ) == len(days)


def test_day_range_filter_prunes_partitions(spark, tmp_path):
    rows = [(day, None, january_timestamp(day), "1", "Ann") for day in (1, 2, 3)]
    table_path = tmp_path / "customer_deliveries.parquet"
    source_df = make_df(spark, "customer_deliveries", rows).selectExpr(
        "*", "date(received_at) AS received_date"
    )
    source_df.write.parquet(str(table_path), partitionBy="received_date")
    # Add a corrupt file so the test fails if this partition is read.
    (table_path / "received_date=2025-01-01" / "broken.parquet").write_text(
        "not Parquet"
    )
    deliveries_df = read_table(spark, str(tmp_path), "customer_deliveries")
    assert to_multiset(
        DayRange(date(2025, 1, 2), date(2025, 1, 5)).received(deliveries_df)
    ) == to_multiset(rows[1:])


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2025, 1, 2), date(2025, 1, 1))
