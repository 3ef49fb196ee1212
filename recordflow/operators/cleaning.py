"""Header and row cleaning for DataFrames of raw strings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from recordflow.errors import ColumnError
from recordflow.functions.columns import all_not_null, column
from recordflow.functions.text import missing_to_null, normalize_name


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`ColumnError` listing the missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ColumnError(f"{source} lacks the columns {missing}; it has {df.columns}")
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace each space with an underscore."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ColumnError(f"the headers {df.columns} collide as {duplicates}")
    return df.toDF(*names)


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: missing_to_null(name) for name in string_cols})


def drop_incomplete_rows(
    df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of ``required_cols`` (all columns by default).

    Values are not parsed or trimmed. Missing-value tokens in the remaining rows become null.
    """
    required_cols = df.columns if required_cols is None else required_cols
    return nullify_missing_values(require_columns(df, required_cols)).filter(
        all_not_null(required_cols)
    )


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` to avoid recomputing them; the data is unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    evaluate every regex of a parsed column twice. A generator acts as a pushdown barrier. Column
    pruning and predicate pushdown still apply to the other columns.
    """
    other_cols = [column(name) for name in df.columns if name not in columns]
    barrier = inline(array(struct(*map(column, columns))))
    return df.select(*other_cols, barrier).select(*map(column, df.columns))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return prevent_filter_pushdown(require_columns(df, keys), *keys).filter(
        all_not_null(keys)
    )
