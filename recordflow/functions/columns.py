"""Helpers shared by the column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from operator import and_
from typing import Literal, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)

ColumnOrName = Column | str
OnError = Literal["null", "raise"]
T = TypeVar("T")


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column. Names are escaped because headers may contain dots."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by ``build`` for the lifetime of the active SparkContext.

    Building each expression node requires calls into the JVM. That overhead adds up for parsing
    rules that are reused in every run and micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkContext._active_spark_context))


def all_not_null(values: Iterable[ColumnOrName]) -> Column:
    """Return true where all ``values`` are non-null."""
    return reduce(and_, (column(value).isNotNull() for value in values), lit(True))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def apply_error_policy(
    result: Column, errors: OnError, *, failed: Column, problem: str, text: Column
) -> Column:
    """Return ``result``. With ``errors="raise"``, fail the job on rows where ``failed`` is true."""
    if errors == "null":
        return result
    if errors != "raise":
        raise ValueError(f"errors must be 'null' or 'raise', not {errors!r}")
    message = concat(lit(f"{problem}: "), coalesce(text, lit("<missing>")))
    return when(failed, raise_error(message)).otherwise(result)
