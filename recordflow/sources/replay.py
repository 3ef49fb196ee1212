"""Replay archived tables in their original delivery format, for backfills and rebuilds.

No row is added, dropped or altered: an extract is written back to CSV, and a deliveries table is
replayed as a sequence of batches or a file stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from recordflow.sources.csv import CSV_DIALECT
from recordflow.sources.deliveries import DayRange, read_feed
from recordflow.workspace import new_scratch_folder

DEFAULT_PARTS = 3


def write_csv_extract(df: DataFrame, headers: Sequence[str], file_name: str) -> str:
    """Write ``df`` to a scratch CSV with the source ``headers`` and return its path."""
    path = f"{new_scratch_folder(df.sparkSession, 'extract')}/{file_name}"
    df.toDF(*headers).write.csv(path, **CSV_DIALECT)
    return path


def received_day_ranges(
    deliveries_df: DataFrame, parts: int = DEFAULT_PARTS
) -> list[DayRange]:
    """Return up to ``parts`` consecutive, near-equal date ranges covering all received dates."""
    received_date = col("received_at").cast("date")
    min_date, max_date = deliveries_df.agg(
        F.min(received_date), F.max(received_date)
    ).first()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    start_offsets = sorted({num_days * index // parts for index in range(parts)})
    return [
        DayRange(min_date + timedelta(start), min_date + timedelta(end - 1))
        for start, end in zip(start_offsets, [*start_offsets[1:], num_days])
    ]


def split_by_received_day(
    deliveries_df: DataFrame, parts: int = DEFAULT_PARTS
) -> list[DataFrame]:
    """Split ``deliveries_df`` into consecutive batches by received date."""
    date_ranges = received_day_ranges(deliveries_df, parts)
    return [date_range.received(deliveries_df) for date_range in date_ranges] or [
        deliveries_df
    ]


def split_into_batches(df: DataFrame, parts: int = DEFAULT_PARTS) -> list[DataFrame]:
    """Split a table with no arrival time by row hash, so each row is in exactly one batch."""
    bucket = pmod(xxhash64(*df.columns), lit(parts))
    return [df.filter(bucket == index) for index in range(parts)]


def replay_as_stream(parts: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append ``parts`` to a scratch folder in order, yielding a stream over it after each write."""
    spark = parts[0].sparkSession
    folder = new_scratch_folder(spark, "feed")
    for batch_df in parts:
        batch_df.write.mode("append").parquet(folder)
        yield read_feed(spark, folder, batch_df.schema)
