"""Column expressions and row identity helpers shared by the corpus operators.

No operator requires ids to be non-null or unique. A document is identified by its id and a hash of
its text. Rows that match on both are distinguished by a row id assigned at materialization.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from recordflow.functions.columns import ColumnOrName, column
from recordflow.workspace import materialize


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(column(text), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace; null text yields an empty array."""
    # Splitting on a single literal character is much faster than splitting on a character class.
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\t-\r]", " "), " "), ""
    )


def merge_result_columns(
    df: DataFrame, results: Mapping[str, Column], inside: str | None = None
) -> list[Column]:
    """Return the columns of ``df`` followed by ``results``, which replace same-named columns.

    If the columns of ``df`` have since been nested in a struct, ``inside`` names that struct.
    """
    result_names = {name.lower() for name in results}
    get_column = column if inside is None else col(inside).getField
    passthrough = {
        name: get_column(name)
        for name in df.columns
        if name.lower() not in result_names
    }
    return [value.alias(name) for name, value in {**passthrough, **results}.items()]


def materialize_with_row_ids(
    df: DataFrame, label: str, row_id_col: str = "row_number"
) -> DataFrame:
    """Add a unique row id and materialize ``df`` so that the ids are stable across retries."""
    return materialize(df.withColumn(row_id_col, monotonically_increasing_id()), label)


def identity(key: str, text: str) -> Column:
    """Build a join key struct of ``id`` and ``text_hash``. It is never null, so null ids match."""
    return struct(column(key).alias("id"), xxhash64(column(text)).alias("text_hash"))


def dedup_sort_key() -> Column:
    """Build a sort key from ``identity`` and ``row_number``: ascending id, nulls last."""
    id_is_null = col("identity.id").isNull().alias("no_id")
    return struct(id_is_null, "identity.id", "identity.text_hash", "row_number")
