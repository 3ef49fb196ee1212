"""Base classes for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.plans.keyed import typed_customers
from recordflow.session import is_local_mode, set_if_unset
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.schemas import TABLE_SCHEMAS

_LAST_BATCH = "last_batch"

# State grows with the number of customers, so use RocksDB to keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    applied = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Spark may replay a micro-batch after a restart. Each batch's writes are committed together with
    its batch ID, which makes them atomic and idempotent.
    """

    feed_schema: ClassVar[str] = TABLE_SCHEMAS["loan_deliveries"]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableGroup(spark, folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of :meth:`transform` output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.tables.folder}/_checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        state_settings = dict(_STATE_SETTINGS)
        if is_local_mode(spark):
            # Each partition opens a RocksDB instance, and Spark cannot coalesce state partitions.
            num_cores = spark.sparkContext.defaultParallelism
            state_settings["spark.sql.shuffle.partitions"] = str(num_cores)
        with _temporary_defaults(spark, state_settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def with_stored(self, table: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows of ``table`` that have matching keys, if the table exists."""
        if not self.tables.exists(table):
            return df
        return df.unionByName(self.tables.read(table, df))

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.note(_LAST_BATCH, -1):
            # Spark commits a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.tables.commit():
            self.store(batch_df)
            self.tables.set_note(_LAST_BATCH, batch_id)


class FeedJobWithCustomers(FeedJob):
    """A streaming job that also needs the full customer extract."""

    def __init__(self, spark: SparkSession, folder: str, raw_customers_df: DataFrame):
        super().__init__(spark, folder)
        self.customers = typed_customers(raw_customers_df)
