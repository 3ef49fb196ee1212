"""Ordered audit log of how many records each step loaded, removed, cleaned, flagged and wrote."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, inline, lit, struct

from recordflow.functions.columns import column
from recordflow.functions.dates import date_order_flag
from recordflow.operators.keys import compute_key_statistics

# Dashboards filter audit entries on these exact strings, so preserve them, including misspellings.
LOAD_FUNCTION = "load_and_clean_csv"
QUOTES_FUNCTION = "remove_quotes_from_field"
DATE_ORDER_FUNCTION = "flag_returned_before_checkout"
WRITE_FUNCTIONS = {"sql": "_save_to_sql", "csv": "_save_to_csv"}
LOADED_ACTION = "%s loaded rows"
RENAMED_ACTION = "%s columns renamed"
FILTERED_ACTION = "%s filtered rows"
KEY_VIOLATION_ACTION = "%s rows with pk violation"
QUOTES_ACTION = "column %s bad data cleaned"
DATE_ORDER_ACTION = "%s flagged as returned before checkout"
WRITE_ACTIONS = {"sql": "%s saved to SQL", "csv": "%s saved to CSV"}
COUNT_COLUMN = "records_effected"


class AuditEntry(NamedTuple):
    """An audit log entry: an ``action`` template, its ``subject`` and the record ``count``."""

    function_name: str
    action: str
    subject: Column | str
    count: Column


def build_load_entries(
    source: Column | str, column_count: Column | int | None = None
) -> list[AuditEntry]:
    """Build entries for ``compute_key_statistics`` output, plus a renamed-column count if given."""
    counts = {
        LOADED_ACTION: col("loaded_rows"),
        RENAMED_ACTION: column_count,
        FILTERED_ACTION: col("filtered_rows"),
        KEY_VIOLATION_ACTION: col("surplus_rows"),
    }
    return [
        AuditEntry(LOAD_FUNCTION, action, source, lit(count))
        for action, count in counts.items()
        if count is not None
    ]


def build_quotes_entry(cleaned_column: str, count: str) -> AuditEntry:
    """Build an entry counting the quote characters (not rows) removed from a column."""
    return AuditEntry(QUOTES_FUNCTION, QUOTES_ACTION, cleaned_column, column(count))


def build_date_order_entry(flag_name: str, count: str) -> AuditEntry:
    """Build an entry counting the rows whose end date precedes their start date."""
    return AuditEntry(DATE_ORDER_FUNCTION, DATE_ORDER_ACTION, flag_name, column(count))


def build_write_entry(table: str, sink_type: str, row_count: int) -> AuditEntry:
    """Build an entry for a successful write."""
    return AuditEntry(
        WRITE_FUNCTIONS[sink_type], WRITE_ACTIONS[sink_type], table, lit(row_count)
    )


class AuditLog:
    """Collects audit entries in call order and numbers them in the ``step`` column.

    Counts are evaluated lazily when the log is read. Pass ``by`` to produce one log per group,
    such as a file or a delivery date.
    """

    def __init__(self, by: Sequence[str] = ()):
        self._by = list(by)
        self._parts: list[DataFrame] = []
        self._steps = 0

    def record(self, counts: DataFrame, *entries: AuditEntry) -> AuditLog:
        """Append ``entries``, evaluated against ``counts``, which must have one row per group."""
        entry_structs = [
            struct(
                lit(step).cast("long").alias("step"),
                lit(entry.function_name).alias("function_name"),
                format_string(entry.action, lit(entry.subject)).alias("action"),
                entry.count.cast("long").alias(COUNT_COLUMN),
            )
            for step, entry in enumerate(entries, start=self._steps + 1)
        ]
        self._parts.append(
            counts.select(*map(column, self._by), inline(array(*entry_structs)))
        )
        self._steps += len(entries)
        return self

    def entries(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts)


def audit_table(
    df: DataFrame, label: str, keys: Sequence[str], start: str, end: str, flag_name: str
) -> DataFrame:
    """Audit a table's primary key and the order of two date columns in a single pass."""
    counts = compute_key_statistics(
        df, keys, kept_totals={"flagged_rows": date_order_flag(start, end)}
    )
    entries = [
        *build_load_entries(label),
        build_date_order_entry(flag_name, "flagged_rows"),
    ]
    return AuditLog().record(counts, *entries).entries()
