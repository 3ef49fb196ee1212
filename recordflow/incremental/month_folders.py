"""Typed loans partitioned by checkout month, compatible with any Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, bool_or, col, count, lit, xxhash64

from recordflow.errors import SourceError
from recordflow.functions.dates import month_label, month_number
from recordflow.incremental.merging import get_newer_versions, with_baseline_version
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import total
from recordflow.plans.keyed import TYPED_FIELDS, typed_loans
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.schemas import VERSION_ORDER
from recordflow.workspace import materialize

MONTH_COLUMN = "checkout_month"

_SCHEMA = (
    "book_pk bigint, book_name string, book_checkout_date date, book_returned_date date, "
    "maximum_days_to_borrow string, book_customer_fk bigint, exported_at timestamp_ntz, "
    f"row_id bigint, {MONTH_COLUMN} string"
)
_COUNT_COLUMNS = ("rows_before", "rows_removed", "rows_added")


def _with_month(loans: DataFrame) -> DataFrame:
    month = month_number("book_checkout_date").alias(MONTH_COLUMN)
    return loans.select(*TYPED_FIELDS, *VERSION_ORDER, month).withColumn(
        MONTH_COLUMN, month_label(MONTH_COLUMN)
    )


class MonthPartitionedTable:
    """Loans partitioned as ``<folder>/checkout_month=YYYY-MM``, with null dates in ``unknown``.

    Partition overwrites are not atomic, so a refresh first writes the new partition contents to a
    write-ahead journal. If it is then interrupted, the next refresh replays the journal first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._journal = TableGroup(spark, f"{self.folder}/_journal")

    def create(self, raw_loans: DataFrame) -> None:
        """Initialize the table from a full loan extract, unless already created."""
        if self._journal.note("created"):
            return
        with self._journal.commit():
            self._replace_months(
                _with_month(with_baseline_version(typed_loans(raw_loans)))
            )
            self._journal.set_note("created", True)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)

    def refresh(self, deliveries: DataFrame, name: str) -> DataFrame:
        """Upsert the latest version of each delivered loan and return row counts for every month.

        Only partitions with added or removed rows are rewritten, and versions no newer than the
        stored ones are ignored. Rerunning the last refresh with the same ``name`` and rows returns
        the same report.
        """
        if not self._journal.note("created"):
            raise SourceError(
                f"{self.folder} has not been created from a full extract yet"
            )
        self._finish_pending()
        fingerprint = deliveries.agg(
            count("*"), bit_xor(xxhash64(*deliveries.columns))
        ).first()
        if self._journal.note("refresh") != [name, *fingerprint]:
            with self._journal.commit():
                self._plan(typed_loans(deliveries, keep=VERSION_ORDER))
                self._journal.set_note("refresh", [name, *fingerprint])
                self._journal.set_note("pending", True)
            self._finish_pending()
        counts_after = (
            self.read().groupBy(MONTH_COLUMN).agg(count("*").alias("rows_after"))
        )
        report = (
            self._journal.read("months")
            .join(counts_after, MONTH_COLUMN, "left")
            .fillna(0, ["rows_after"])
        )
        return report.select(MONTH_COLUMN, *_COUNT_COLUMNS, "rows_after", "rewritten")

    def _plan(self, incoming: DataFrame) -> None:
        existing = self.read()
        matched_loans = lookup_join(
            existing, incoming, "book_pk", "left_semi", lookup_repeats=True
        )
        upserts = materialize(
            _with_month(get_newer_versions(incoming, matched_loans, "book_pk")),
            "new-loans",
        )
        replaced_keys = upserts.select("book_pk", lit("removed").alias("fate"))
        tagged_rows = (
            lookup_join(existing, replaced_keys, "book_pk")
            .fillna({"fate": "kept"})
            .unionByName(upserts.withColumn("fate", lit("added")))
        )
        change_kind = col("fate")
        counts = tagged_rows.groupBy(MONTH_COLUMN).agg(
            total(change_kind != "added").alias("rows_before"),
            total(change_kind == "removed").alias("rows_removed"),
            total(change_kind == "added").alias("rows_added"),
            bool_or(change_kind != "kept").alias("rewritten"),
        )
        affected_months = self._month_names(
            self._journal.replace("months", counts).filter("rewritten")
        )
        rows_to_write = tagged_rows.filter(
            col(MONTH_COLUMN).isin(affected_months) & (change_kind != "removed")
        )
        self._journal.replace("rows", rows_to_write.drop("fate"))

    def _finish_pending(self) -> None:
        if self._journal.note("pending"):
            with self._journal.commit():
                self._apply(self._journal.read("months"), self._journal.read("rows"))
                self._journal.set_note("pending", False)

    def _apply(self, month_counts: DataFrame, loans: DataFrame) -> None:
        self._replace_months(loans)
        # Dynamic partition overwrite skips partitions with no output rows, so clear them explicitly.
        emptied_months = month_counts.filter(
            "rows_added = 0 AND rows_removed = rows_before"
        )
        for month in self._month_names(emptied_months):
            empty_df = loans.drop(MONTH_COLUMN).filter(lit(False))
            empty_df.write.mode("overwrite").parquet(
                f"{self.folder}/{MONTH_COLUMN}={month}"
            )

    def _replace_months(self, loans: DataFrame) -> None:
        # Rebalance to avoid small files while still splitting months that are too large for one task.
        writer = (
            loans.hint("rebalance", MONTH_COLUMN)
            .write.partitionBy(MONTH_COLUMN)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder)

    @staticmethod
    def _month_names(month_counts: DataFrame) -> list[str]:
        """Collect the month labels to the driver. The result is bounded by the number of months."""
        return [month for (month,) in month_counts.select(MONTH_COLUMN).collect()]
