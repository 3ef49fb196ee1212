"""Validate and parse a table of whole CSV files (``file_id``, ``file_kind``, ``file_text``).

Each file is validated within its own row, which isolates failures and avoids a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    array_union,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    substring_index,
    transform,
    when,
)

from recordflow.errors import SourceError
from recordflow.functions import csv_text
from recordflow.functions.columns import first_matching_label
from recordflow.functions.numbers import exact_integer
from recordflow.functions.text import missing_to_null, normalized_name
from recordflow.operators import audit
from recordflow.operators.cleaning import prevent_filter_pushdown
from recordflow.operators.keys import compute_key_statistics
from recordflow.sinks.base import Sink
from recordflow.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    LOAN_COLUMNS,
    LOAN_KEY,
)
from recordflow.workspace import materialize

log = logging.getLogger(__name__)

STATUS_OK = "ok"
FAILED_FILES_TABLE = "failed_files"


def is_customer_file() -> Column:
    """Check for a customer file. Any other ``file_kind``, including null, means a loan file."""
    return col("file_kind").eqNullSafe("customers")


def _key_column() -> Column:
    return when(is_customer_file(), CUSTOMER_KEY).otherwise(LOAN_KEY)


def _text_without_bom() -> Column:
    return csv_text.without_byte_order_mark("file_text")


def with_header(files: DataFrame) -> DataFrame:
    """Add raw ``header`` fields and normalised ``names`` from the first record, or null if none."""
    header = csv_text.field_values(csv_text.first_record(_text_without_bom()))
    column_names = transform("header", normalized_name)
    return prevent_filter_pushdown(
        files.withColumn("header", header).withColumn("names", column_names), "names"
    )


def with_status(files: DataFrame) -> DataFrame:
    """Add ``names`` and ``status``: ``ok`` for a valid file, otherwise the first failed check."""
    column_names = col("names")
    is_well_formed = col("_regular")
    error_conditions = {
        "unreadable": col("file_text").isNull(),
        "empty": csv_text.has_no_record(_text_without_bom()),
        "open_quote": ~is_well_formed & ~csv_text.quotes_close(_text_without_bom()),
        "too_many_fields": ~is_well_formed,
        "header_collision": size(array_distinct(column_names)) < size(column_names),
        "no_key_column": ~array_contains(column_names, _key_column()),
    }
    validated_df = (
        with_header(files)
        .withColumn(
            "_regular", csv_text.fits_width(_text_without_bom(), size(column_names))
        )
        .withColumn(
            "status", first_matching_label(error_conditions, otherwise=STATUS_OK)
        )
    )
    return prevent_filter_pushdown(validated_df.drop("header", "_regular"), "status")


def _parse_records(
    validated_df: DataFrame,
    metadata_columns: Sequence[str],
    column_mapping: Mapping[str, Column],
) -> DataFrame:
    """Parse the ``column_mapping`` fields from valid files, with the header as ``record_no`` 0."""
    field_indices = {
        f"_at_{alias}": array_position("names", name) - 1
        for alias, name in column_mapping.items()
    }
    records = (
        validated_df.filter(col("status") == STATUS_OK)
        .withColumns({name: index.cast("int") for name, index in field_indices.items()})
        .select(
            *metadata_columns,
            *field_indices,
            posexplode(csv_text.records(_text_without_bom())),
        )
        .toDF(*metadata_columns, *field_indices, "record_no", "record")
        .withColumn("fields", csv_text.raw_fields("record"))
    )
    values = {
        alias: csv_text.field_value(get("fields", f"_at_{alias}"))
        for alias in column_mapping
    }
    return records.withColumns(values).select(
        *metadata_columns,
        col("record_no").cast("long"),
        *(missing_to_null(alias).alias(alias) for alias in column_mapping),
    )


def parse_file_records(
    validated_df: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Parse each valid file from :func:`with_status` into one row per record, numbered from 1.

    Fields are matched to ``columns`` by normalised header name, regardless of position. Missing
    columns, missing trailing fields and missing-value tokens become null. Extra fields are ignored.
    """
    records = _parse_records(
        validated_df, ["file_id"], {name: lit(name) for name in columns}
    )
    return records.filter(col("record_no") > 0)


def validate_files(
    files: DataFrame, report_sink: Sink, stop_on_failure: bool = False
) -> DataFrame:
    """Return each file's status and column and row counts, saving failures with path and reason."""
    is_valid = col("status") == STATUS_OK
    file_stats = with_status(files).select(
        "file_id",
        "file_path",
        "status",
        when(is_valid, size("names")).cast("long").alias("column_count"),
        when(is_valid, size(csv_text.records(_text_without_bom())) - 1)
        .cast("long")
        .alias("row_count"),
    )
    file_stats = materialize(file_stats, "file-shapes")
    invalid_files = file_stats.filter(~is_valid).select(
        "file_id", "file_path", "status"
    )
    if failure_count := report_sink.save(FAILED_FILES_TABLE, invalid_files):
        log.warning(
            "%d files cannot be loaded; see %s", failure_count, FAILED_FILES_TABLE
        )
        if stop_on_failure:
            first_failure = invalid_files.orderBy("file_id").first()
            raise SourceError(
                f"cannot load {first_failure.file_path}: {first_failure.status}"
            )
    return file_stats.drop("file_path")


def audit_files(files: DataFrame) -> DataFrame:
    """Build a load audit per valid file: loaded and filtered rows, columns and key violations."""
    validated_df = with_status(files).withColumns(
        {
            "file_name": substring_index("file_path", "/", -1),
            "column_count": size("names"),
        }
    )
    metadata_columns = ["file_id", "file_name", "column_count"]
    records = _parse_records(validated_df, metadata_columns, {"key": _key_column()})
    key_stats = compute_key_statistics(
        records.withColumn("key", exact_integer("key")), ["key"], by=metadata_columns
    )
    # Subtract the header, which was counted as a null-key record so header-only files are audited.
    for metric in ("loaded_rows", "filtered_rows"):
        key_stats = key_stats.withColumn(metric, col(metric) - 1)
    entries = audit.build_load_entries(col("file_name"), col("column_count"))
    return audit.AuditLog(by=["file_id"]).record(key_stats, *entries).entries()


def list_header_names(files: DataFrame) -> DataFrame:
    """List header fields with their normalised names, flagging name collisions within a file."""
    exploded_header = posexplode_outer("header").alias("at", "raw_name")
    header_fields = with_header(files).select("file_id", exploded_header)
    normalized_df = header_fields.filter(col("at").isNotNull()).select(
        "file_id",
        (col("at") + 1).cast("long").alias("column_no"),
        "raw_name",
        normalized_name("raw_name").alias("normalized_name"),
    )
    name_count = count("*").over(Window.partitionBy("file_id", "normalized_name"))
    return normalized_df.withColumn("collides", name_count > 1)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Detect schema drift per file: missing, unexpected, duplicate or reordered columns."""
    expected = when(is_customer_file(), lit(list(CUSTOMER_COLUMNS))).otherwise(
        lit(list(LOAN_COLUMNS))
    )
    actual = col("names")
    column_name = col("column_name")
    drift_conditions = {
        "absent": array_contains(expected, column_name)
        & ~array_contains(actual, column_name),
        "unexpected": ~array_contains(expected, column_name),
        "repeated": size(actual) - size(array_remove(actual, column_name)) > 1,
        "moved": array_position(actual, column_name)
        != array_position(expected, column_name),
    }
    return (
        with_header(files)
        .withColumn("column_name", explode(array_union(expected, actual)))
        .select(
            "file_id",
            "column_name",
            first_matching_label(drift_conditions).alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )
