"""Daily audit metrics and data quality alerts for loan deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date

from recordflow import filesystem
from recordflow.functions.text import character_count, is_missing
from recordflow.operators import audit
from recordflow.operators.keys import compute_key_statistics
from recordflow.plans import keyed
from recordflow.session import get_shuffle_partitions
from recordflow.sources.deliveries import DayRange

DELIVERY_DATE_COLUMN = "delivery_date"


def _parse_with_delivery_date(deliveries: DataFrame) -> DataFrame:
    return keyed.parse_raw_loans(deliveries).withColumn(
        DELIVERY_DATE_COLUMN, col("received_at").cast("date")
    )


class DeliveryAudit:
    """A persistent audit table in ``folder``, partitioned by delivery date."""

    _SCHEMA = f"{DELIVERY_DATE_COLUMN} date, step bigint, function_name string, action string, {audit.COUNT_COLUMN} bigint"

    def __init__(
        self, spark: SparkSession, folder: str, source_name: str = "loans.csv"
    ):
        self.spark = spark
        self.folder = folder
        self.source_name = source_name

    def audit(self, deliveries: DataFrame, day_range: DayRange) -> None:
        """Write the audit entries for ``day_range``, overwriting only those dates' partitions."""
        metrics = {
            "quotes": character_count("book_checkout"),
            "reversed_rows": col("returned_before_checkout"),
        }
        loans = _parse_with_delivery_date(day_range.received(deliveries))
        counts = compute_key_statistics(
            loans, ["book_pk"], by=[DELIVERY_DATE_COLUMN], kept_totals=metrics
        )
        log = audit.AuditLog(by=[DELIVERY_DATE_COLUMN]).record(
            counts,
            *audit.build_load_entries(self.source_name),
            audit.build_quotes_entry("book_checkout", "quotes"),
            audit.build_date_order_entry("returned_before_checkout", "reversed_rows"),
        )
        entries = log.entries().repartition(
            get_shuffle_partitions(self.spark), DELIVERY_DATE_COLUMN
        )
        writer = entries.write.partitionBy(DELIVERY_DATE_COLUMN).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder)

    def entries(self) -> DataFrame:
        empty_df = self.spark.createDataFrame([], self._SCHEMA)
        if not filesystem.exists(self.spark, self.folder):
            return empty_df
        return (
            self.spark.read.schema(self._SCHEMA)
            .parquet(self.folder)
            .select(*empty_df.columns)
        )


def delivery_quality_alerts(
    deliveries: DataFrame,
    baseline_days: int = 14,
    min_bad_count: int = 5,
    rate_multiplier: int = 2,
) -> DataFrame:
    """Compare each column's daily bad-value rate with the preceding ``baseline_days`` days.

    ``alert`` is true when there are at least ``min_bad_count`` bad values and their rate exceeds
    ``rate_multiplier`` times the baseline rate.
    """
    bad_value_conditions = {
        "id": col("book_pk").isNull(),
        "books": col("book_name").isNull(),
        "book_checkout": col("book_checkout_date").isNull(),
        "book_returned": ~is_missing("book_returned")
        & col("book_returned_date").isNull(),
        "days_allowed_to_borrow": col("max_borrow_days").isNull(),
        "customer_id": col("book_customer_fk").isNull(),
    }
    daily_counts = (
        _parse_with_delivery_date(deliveries)
        .groupBy(DELIVERY_DATE_COLUMN)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in bad_value_conditions.items()
            ),
        )
        .unpivot(
            [DELIVERY_DATE_COLUMN, "row_count"],
            list(bad_value_conditions),
            "column_name",
            "bad_count",
        )
    )
    baseline_window = Window.partitionBy("column_name").orderBy(
        unix_date(DELIVERY_DATE_COLUMN)
    )
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    with_baseline = daily_counts.select(
        DELIVERY_DATE_COLUMN,
        "column_name",
        "row_count",
        "bad_count",
        coalesce(F.sum("row_count").over(baseline_window), lit(0)).alias(
            "baseline_rows"
        ),
        coalesce(F.sum("bad_count").over(baseline_window), lit(0)).alias(
            "baseline_bad"
        ),
    )
    # Cross-multiply as decimals: products of row counts overflow 64 bits at a few billion rows a day.
    observed = col("bad_count").cast("decimal(18)") * col("baseline_rows")
    threshold = (col("baseline_bad") * rate_multiplier).cast("decimal(18)") * col(
        "row_count"
    )
    return with_baseline.withColumn(
        "alert", (col("bad_count") >= min_bad_count) & (observed > threshold)
    )
