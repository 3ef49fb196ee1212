"""Primary-key checks. Counts use aggregation, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, max_by, struct, when

from recordflow.functions.columns import all_not_null, column, concat_matching_labels
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize


def total(col: Column) -> Column:
    """Sum a count or boolean column, returning zero instead of null for empty input."""
    return coalesce(F.sum(col.cast("long")), lit(0))


def compute_key_statistics(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    kept_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute primary-key statistics in a single pass, optionally grouped by the ``by`` columns.

    ``loaded_rows`` counts all rows, ``filtered_rows`` those with a null in any key column, and
    ``surplus_rows`` the duplicates beyond the first row of each non-null key. Each expression in
    ``kept_totals`` is summed over the rows with non-null keys in the same pass.
    """
    kept_totals = kept_totals or {}
    key_counts = df.groupBy(*map(column, [*by, *keys])).agg(
        count("*").alias("_rows"),
        *(total(expr).alias(name) for name, expr in kept_totals.items()),
    )
    has_valid_key = all_not_null(keys)
    row_count = F.col("_rows")
    return key_counts.groupBy(*map(column, by)).agg(
        total(row_count).alias("loaded_rows"),
        total(when(~has_valid_key, row_count)).alias("filtered_rows"),
        total(when(has_valid_key, row_count - 1)).alias("surplus_rows"),
        (count_if(has_valid_key & (row_count > 1)) > 0).alias("has_duplicate_keys"),
        *(total(when(has_valid_key, column(name))).alias(name) for name in kept_totals),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a materialized table of duplicate non-null keys with their counts in ``key_rows``."""
    key_counts = df.groupBy(column(key)).agg(count(column(key)).alias("key_rows"))
    return materialize(key_counts.filter(F.col("key_rows") > 1), "repeated-keys")


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, including the first, with ``key_rows`` appended."""
    return lookup_join(df, repeated_keys(df, key), key, "inner")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns per duplicate key.

    Comparisons are null-safe. ``conflict_columns`` is empty when the rows are exact duplicates.
    """
    value_cols = [name for name in df.columns if name != key]
    versions = find_duplicate_key_rows(df, key).distinct()

    def has_conflict(name: str) -> Column:
        non_null_count = count(column(name))
        is_partly_null = (non_null_count > 0) & (non_null_count < count("*"))
        return is_partly_null | (F.min(column(name)) != F.max(column(name)))

    return versions.groupBy(column(key).alias("key_value")).agg(
        F.max("key_rows").alias("row_count"),
        count("*").alias("version_count"),
        concat_matching_labels({name: has_conflict(name) for name in value_cols}).alias(
            "conflict_columns"
        ),
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by``; nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(
        struct(*map(column, value_cols)), struct(*map(column, order_by))
    )
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row.alias("_row"))
    return latest_df.select(*map(column, keys), "_row.*").select(
        *map(column, df.columns)
    )
