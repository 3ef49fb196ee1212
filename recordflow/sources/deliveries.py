"""Read delivered records by received-date range or as a stream."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

PARTITION_COLUMN = "received_date"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def received(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the rows whose ``received_at`` falls within this date range.

        If the table is partitioned by ``received_date``, partitions outside the range are pruned.
        """
        is_partitioned = PARTITION_COLUMN in deliveries_df.columns
        received_date = col(PARTITION_COLUMN if is_partitioned else "received_at").cast(
            "date"
        )
        return deliveries_df.filter(received_date.between(self.first, self.last)).drop(
            PARTITION_COLUMN
        )


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, oldest first.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)
