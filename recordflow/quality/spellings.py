"""Profiling of how distinct raw date, loan period and id strings are parsed.

Values are aggregated first, so each distinct string is parsed once rather than once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordflow.functions.columns import OnError
from recordflow.functions.dates import cleaned_date, day_first_date, unquoted_date
from recordflow.functions.numbers import exact_integer, truncated_integer
from recordflow.functions.periods import period_days, period_status
from recordflow.functions.text import character_count
from recordflow.operators.profiling import count_raw_values, unpivot_non_missing


def profile_date_values(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse each distinct date string three ways: raw, unquoted, and both unquoted and trimmed."""
    return count_raw_values(unpivot_non_missing(df, column_names)).withColumns(
        {
            "quote_count": character_count("raw_text"),
            "raw_date": day_first_date("raw_text"),
            "unquoted_date": unquoted_date("raw_text"),
            "cleaned_date": cleaned_date("raw_text"),
        }
    )


def profile_period_values(
    df: DataFrame, column_name: str, errors: OnError = "null"
) -> DataFrame:
    """Convert each distinct loan period string to days and report its parse status."""
    return count_raw_values(unpivot_non_missing(df, [column_name])).select(
        col("raw_text").alias("period_text"),
        "row_count",
        period_status("raw_text").alias("status"),
        period_days("raw_text", errors).alias("max_borrow_days"),
    )


def profile_nonstandard_ids(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the ids not formatted as plain integers, with their exact and truncating casts."""
    is_plain_integer = exact_integer("value").cast("string").eqNullSafe(col("value"))
    return count_raw_values(
        unpivot_non_missing(df, column_names).filter(~is_plain_integer)
    ).withColumns(
        {
            "exact_id": exact_integer("raw_text"),
            "truncated_id": truncated_integer("raw_text"),
        }
    )
