"""Streaming jobs for the loan feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    hour,
    lit,
    unix_date,
    when,
    xxhash64,
)

from recordflow.functions.columns import first_matching_label
from recordflow.functions.dates import hour_start
from recordflow.functions.numbers import exact_integer
from recordflow.functions.text import character_count
from recordflow.incremental.merging import get_loans_without_key
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.keys import total
from recordflow.plans import keyed
from recordflow.sources.schemas import LOAN_COLUMNS, LOAN_KEY, TABLE_SCHEMAS
from recordflow.streaming.feed_job import FeedJob, FeedJobWithCustomers
from recordflow.workspace import temporary_table

DETAIL_TABLE = "books_with_customers"
SUMMARY_TABLE = "books_per_customer"
REJECTED = "rejected"
HOURLY_COUNTS_TABLE = "hourly_counts"
DIVERTED_TABLE = "diverted"
VERSIONS_TABLE = "loan_versions"
STATUS_TABLE = "loan_status"

_VERSION_FIELDS = ("exported_at", *LOAN_COLUMNS)
_NULL_DAY_SENTINEL = -(1 << 31)
_HOURS_PER_RANGE = 31 * 24


class LoanDetailFeed(FeedJobWithCustomers):
    """Cleans and flags incoming loans, joins customer names, and appends to the detail table.

    Rows without a parseable id go to ``rejected``. Late rows are never dropped.
    """

    def store(self, batch: DataFrame) -> None:
        loans = keyed.enrich_loans(keyed.typed_loans(batch, keep=["row_id"]))
        self.tables.append(DETAIL_TABLE, keyed.loan_detail(loans, self.customers))
        self.tables.append(REJECTED, get_loans_without_key(batch))

    def result(self) -> DataFrame:
        return self.tables.read(DETAIL_TABLE)


class CustomerSummaryFeed(FeedJobWithCustomers):
    """Incrementally maintains the per-customer summary of all raw loan rows seen so far.

    The state is one row per customer id. Names are joined only to the totals that changed.
    """

    feed_schema = TABLE_SCHEMAS["loans_raw"]
    output_mode = "update"

    def transform(self, feed: DataFrame) -> DataFrame:
        return keyed.aggregate_loan_totals(
            drop_null_keys(keyed.typed_loans(feed), "book_customer_fk")
        )

    def store(self, batch: DataFrame) -> None:
        with temporary_table(batch, "changed-totals") as changed_totals:
            summary = keyed.join_names_to_totals(changed_totals, self.customers)
            self.tables.replace_keys(SUMMARY_TABLE, summary, "customer_pk")

    def result(self) -> DataFrame:
        return self.tables.read(SUMMARY_TABLE)


class AuditCountsFeed(FeedJob):
    """Maintains audit counts per export hour, quarantining rows that are late or lack a timestamp.

    Lateness is computed per row as ``received_at - exported_at``. A watermark would make it depend
    on the other rows in the batch, and one mistyped export time could cause valid rows to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay

    def store(self, batch: DataFrame) -> None:
        delay = col("received_at") - col("exported_at")
        is_on_time = coalesce(delay <= self.max_delay, lit(False))
        self.tables.append(DIVERTED_TABLE, batch.filter(~is_on_time))

        has_key = col("book_pk").isNotNull()
        metrics = {
            "loaded_rows": lit(1),
            "filtered_rows": ~has_key,
            "quotes_removed": when(has_key, character_count("book_checkout")),
            "reversed_rows": has_key & col("returned_before_checkout"),
            "overdue_rows": has_key & col("returned_overdue"),
        }
        counts = keyed.parse_raw_loans(batch.filter(is_on_time)).select(
            hour_start("exported_at").alias("hour_start"),
            *(value.cast("long").alias(name) for name, value in metrics.items()),
        )
        epoch_hour = unix_date(col("hour_start").cast("date")) * 24 + hour("hour_start")
        counts = self.with_stored(
            HOURLY_COUNTS_TABLE, counts.withColumn("hour_no", epoch_hour)
        )
        sum_exprs = (total(col(name)).alias(name) for name in metrics)
        hourly = counts.groupBy("hour_no", "hour_start").agg(*sum_exprs)
        self.tables.replace_keys(
            HOURLY_COUNTS_TABLE, hourly, "hour_no", keys_per_range=_HOURS_PER_RANGE
        )

    def result(self) -> DataFrame:
        return self.tables.read(HOURLY_COUNTS_TABLE).drop("hour_no")


class LoanDeduplicationFeed(FeedJob):
    """Deduplicates loan versions, no matter how late a duplicate arrives.

    Duplicates match on ``exported_at`` and all six raw columns. Lookups use the stored table, so no
    streaming state accumulates. The table is partitioned by export day; each batch reads only its
    own partitions and compares all columns only against rows with a matching fingerprint.
    """

    def store(self, batch: DataFrame) -> None:
        export_day = coalesce(
            unix_date(col("exported_at").cast("date")), lit(_NULL_DAY_SENTINEL)
        )
        versions = batch.filter(exact_integer(LOAN_KEY).isNotNull()).select(
            *_VERSION_FIELDS,
            export_day.alias("export_day"),
            xxhash64(*_VERSION_FIELDS).alias("fingerprint"),
        )
        combined = versions.withColumn("is_new", lit(True))
        if self.tables.exists(VERSIONS_TABLE):
            stored = self.tables.read(
                VERSIONS_TABLE, batch.select(export_day.alias("export_day"))
            )
            fingerprints = versions.select("fingerprint").distinct()
            candidates = stored.join(fingerprints, "fingerprint", "left_semi")
            combined = combined.unionByName(candidates.withColumn("is_new", lit(False)))
        deduplicated = combined.groupBy(*versions.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        new_versions = deduplicated.filter("is_new").drop("is_new")
        self.tables.append(
            VERSIONS_TABLE, new_versions.hint("rebalance", "export_day"), "export_day"
        )

    def result(self) -> DataFrame:
        return self.tables.read(VERSIONS_TABLE).select(*_VERSION_FIELDS)


class ReturnMatcher(FeedJob):
    """Matches each loan's checkout event with its return event, regardless of arrival order.

    Only the earliest timestamp per loan and event type is kept, so unlike a stream-stream join it
    needs no time bound between the two, and duplicate events add no state. All state is in the
    stored table, and each batch reads only the key ranges containing its loan ids.
    """

    def store(self, batch: DataFrame) -> None:
        events = keyed.loan_facts(
            batch.dropna(subset=["exported_at"]), keep=["exported_at"]
        )
        events = events.select(
            "book_pk",
            when(col("still_out"), col("exported_at")).alias("opened_at"),
            when(~col("still_out"), col("exported_at")).alias("closed_at"),
            lit(None).alias("status"),
        )
        min_exprs = (F.min(name).alias(name) for name in ("opened_at", "closed_at"))
        event_times = (
            self.with_stored(STATUS_TABLE, events).groupBy("book_pk").agg(*min_exprs)
        )
        status_rules = {
            "no_checkout": col("opened_at").isNull(),
            "no_return": col("closed_at").isNull(),
            "return_first": col("closed_at") < col("opened_at"),
        }
        statuses = event_times.withColumn(
            "status", first_matching_label(status_rules, otherwise="matched")
        )
        self.tables.replace_keys(STATUS_TABLE, statuses, "book_pk")

    def result(self) -> DataFrame:
        return self.tables.read(STATUS_TABLE)
