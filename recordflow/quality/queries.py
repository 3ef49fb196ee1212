"""Entry points that run each data quality check on a directory of lending tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from recordflow.functions.columns import OnError
from recordflow.functions.numbers import exact_integer
from recordflow.operators import audit, cleaning, keys, profiling, sampling
from recordflow.operators.joins import lookup_join
from recordflow.operators.sizing import estimate_task_count
from recordflow.plans import keyed
from recordflow.plans.inputs import read_customers, read_loan_facts, read_loans
from recordflow.quality import (
    date_errors,
    duplicates,
    quarantine,
    reconciliation,
    spellings,
)
from recordflow.sinks.warehouse import Warehouse
from recordflow.sources.schemas import (
    CUSTOMER_KEY,
    EXTRACT_DATE,
    LOAN_COLUMNS,
    LOAN_KEY,
)
from recordflow.sources.tables import read_for_parsing, read_table


def _read_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans_raw")


def _read_loans_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "loans_raw")


def _check_both_extracts(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Run ``check(df, key)`` on each extract and union the results, tagged with ``table_name``."""
    loan_results, customer_results = (
        check(read_table(spark, data_dir, name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in {"loans_raw": LOAN_KEY, "customers_raw": CUSTOMER_KEY}.items()
    )
    return loan_results.unionByName(customer_results)


def _with_integer_key(raw_df: DataFrame, key: str) -> DataFrame:
    converted = cleaning.nullify_missing_values(
        raw_df.withColumn(key, exact_integer(key))
    )
    return cleaning.prevent_filter_pushdown(converted, key)


def key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's columns, rows, null keys and excess rows with a duplicate key."""

    def check(raw_df: DataFrame, key: str) -> DataFrame:
        counts = keys.compute_key_statistics(_with_integer_key(raw_df, key), [key])
        return counts.select(
            lit(len(raw_df.columns)).cast("long").alias("column_count"), "*"
        )

    return _check_both_extracts(spark, data_dir, check)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan row whose id is duplicated after casting to an integer.

    The first occurrence is included so that staff can decide which row is correct. ``key_rows``
    is the number of rows that share the id.
    """
    loans = _with_integer_key(_read_raw_loans(spark, data_dir), LOAN_KEY)
    return keys.find_duplicate_key_rows(loans, LOAN_KEY).select(
        col(LOAN_KEY).alias("book_pk"), "key_rows", *LOAN_COLUMNS[1:]
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the duplicate keys in both extracts as exact duplicates or conflicts.

    Exact duplicates are safe to drop. For conflicts, ``conflict_columns`` lists the columns that
    need manual resolution.
    """
    return _check_both_extracts(
        spark,
        data_dir,
        lambda df, key: keys.find_key_conflicts(_with_integer_key(df, key), key),
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw loans missing an id, checkout date or customer; return date and title are optional.

    Values are not parsed, so a malformed value still counts as present.
    """
    required_columns = ["id", "book_checkout", "customer_id"]
    return cleaning.drop_incomplete_rows(
        _read_raw_loans(spark, data_dir), required_columns
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct checkout and return date string at every cleaning stage.

    Comparing the raw, unquoted and trimmed results shows how many dates each cleaning step
    recovers, and which values remain unparseable.
    """
    return spellings.profile_date_values(
        _read_raw_loans(spark, data_dir), ["book_checkout", "book_returned"]
    )


def period_to_days(
    spark: SparkSession, data_dir: str, errors: OnError = "null"
) -> DataFrame:
    """Convert each distinct loan period string to days and report its parse status.

    ``other_unit`` means the unit is neither weeks nor days, and ``unreadable`` means the quantity
    is not an integer. With ``errors="raise"`` the latter fails the job.
    """
    return spellings.profile_period_values(
        _read_raw_loans(spark, data_dir), "days_allowed_to_borrow", errors
    )


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and truncating casts of the ids in both extracts that aren't plain integers.

    The keyed rules accept only whole numbers, while the strict rules truncate ``7.5`` to 7. This
    lists the raw values affected by that choice, or by casting at all.
    """

    def check(raw_df: DataFrame, key: str) -> DataFrame:
        return spellings.profile_nonstandard_ids(
            raw_df, list(dict.fromkeys([key, CUSTOMER_KEY]))
        )

    nonstandard_ids = _check_both_extracts(spark, data_dir, check)
    qualified_name = concat_ws(".", "table_name", "column_name")
    return nonstandard_ids.withColumn("column_name", qualified_name).drop("table_name")


def audit_other_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit order line items for key problems and ship dates earlier than the order date.

    The audit takes its label, key and date columns as arguments, so it works on tables other than
    loans.
    """
    orders = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"), "o_orderdate"
    )
    line_items = read_table(spark, data_dir, "lineitem")
    # The join tasks also count the keys, which requires each to hold its partition in memory.
    return audit.audit_table(
        lookup_join(
            line_items, orders, "l_orderkey", tasks=estimate_task_count(line_items)
        ),
        label="lineitem",
        keys=["l_orderkey", "l_linenumber"],
        start="o_orderdate",
        end="l_shipdate",
        flag_name="shipped_before_order",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing and distinct values, padding, quotes, lengths and top value.

    Use this as the first check on a new extract. All statistics are exact, and nothing is parsed.
    """
    return _check_both_extracts(
        spark, data_dir, lambda df, _: profiling.profile_columns(df)
    )


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of raw ids, dates and loan periods.

    A pattern replaces each digit with ``9`` and each letter with ``a``. Rare patterns, each with an
    example value, show what the cleaning rules have yet to cover.
    """
    pattern_columns = [name for name in LOAN_COLUMNS if name != "books"]
    return profiling.profile_value_patterns(
        _read_loans_for_parsing(spark, data_dir), pattern_columns
    )


def loan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the quarantine table of invalid raw loans with all their rejection reasons.

    Valid rows are saved with typed columns in the accepted loans table, so every input row appears
    in exactly one of the two tables.
    """
    warehouse = Warehouse.scratch(spark)
    customers = read_customers(spark, data_dir)
    quarantine.quarantine_loans(
        _read_loans_for_parsing(spark, data_dir), customers, warehouse
    )
    return warehouse.load(quarantine.QUARANTINE_TABLE)


def deduplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the loans deduplicated by id, keeping the row with the latest return date.

    Values from different rows are never merged. ``key_rows`` is the number of rows that shared the
    id, and the discarded duplicates are saved in a separate table.
    """
    warehouse = Warehouse.scratch(spark)
    duplicates.deduplicate_loans(read_loans(spark, data_dir), warehouse)
    return warehouse.load(duplicates.DEDUPLICATED_TABLE)


def double_entered_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans entered under a new id, which key checks cannot detect.

    Rows are duplicates if they match on customer, title and both dates. Each later id is paired
    with the smallest one, ``original_pk``.
    """
    return duplicates.find_double_entered_loans(read_loan_facts(spark, data_dir))


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrower ids missing from the customer extract, and flag those delivered later.

    Their loans are missing from the customer summary. An id that appears in no delivery is probably
    a typo or a deleted library card.
    """
    delivered_customers = read_customers(spark, data_dir, "customer_deliveries")
    return reconciliation.find_orphan_customer_ids(
        read_loans(spark, data_dir),
        read_customers(spark, data_dir),
        delivered_customers,
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded row counts with the customer summary total, by month.

    Rows are dropped when the id, customer or name is missing, and duplicate customer records cause
    join fan-out. The counts reconcile exactly.
    """
    customers = read_customers(spark, data_dir)
    return reconciliation.reconcile_row_counts(
        _read_loans_for_parsing(spark, data_dir), customers
    )


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the keyed and strict rule profiles classify the same loan rows.

    Each profile classifies a row as ``dropped``, ``undated``, ``reversed``, ``overdue`` or
    ``on_time``. Mismatched pairs explain the differences between the two profiles' reports.
    """
    return reconciliation.compare_rule_profiles(
        _read_loans_for_parsing(spark, data_dir)
    )


def checkout_date_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid checkout dates that are months away from those of neighbouring loan ids.

    Loan ids are sequential, so an outlier usually has a mistyped year. Each date is compared
    with the median of the ten loans on either side.
    """
    return date_errors.find_checkout_date_outliers(read_loans(spark, data_dir))


def date_error_repairs(
    spark: SparkSession, data_dir: str, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Suggest a correction for each loan whose return date precedes its checkout date.

    A swapped day and month is tried first, then a mistyped year; ``repair`` is ``none`` if
    neither gives a plausible loan. The source data is not modified.
    """
    return date_errors.date_error_repairs(read_loans(spark, data_dir), extract_date)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a stratified sample of on-time, overdue, reversed and undated loans for manual review.

    Each stratum contributes up to ``size`` rows, so rare problems are represented. The sample is
    deterministic for a given seed and input, regardless of row order.
    """
    return_status = keyed.classify_return(
        col("borrow_duration"), col("max_borrow_days")
    )
    loans = read_loan_facts(spark, data_dir).select(
        return_status.alias("stratum"), *keyed.TYPED_FIELDS
    )
    return sampling.stratified_sample(loans, "stratum", size, seed)
