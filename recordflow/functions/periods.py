"""Parsing of free-text borrowing periods, such as ``2 weeks`` or `` 10 Days ``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, when

from recordflow.functions.columns import (
    ColumnOrName,
    OnError,
    apply_error_policy,
    column,
    first_matching_label,
)
from recordflow.functions.text import WHITE_SPACE_PATTERN

# Units are checked in this order, and the first one found anywhere in the text is used.
DAYS_PER_UNIT = {"week": 7, "day": 1}

_LEADING_COUNT_PATTERN = (
    rf"\A{WHITE_SPACE_PATTERN}*+([+-]?[0-9]{{1,9}}){WHITE_SPACE_PATTERN}"
)


def _parse_unit_days(text: Column) -> Column:
    unit_matches = (
        when(text.rlike(f"(?iu){unit}"), days) for unit, days in DAYS_PER_UNIT.items()
    )
    return coalesce(*unit_matches)


def is_unreadable_period(value: ColumnOrName) -> Column:
    """Return true if the text has a known unit but no leading integer, as in ``two weeks``."""
    text = column(value)
    return ~text.rlike(_LEADING_COUNT_PATTERN) & _parse_unit_days(text).isNotNull()


def period_days(value: ColumnOrName, errors: OnError = "null") -> Column:
    """Convert a period to days by multiplying its leading integer by the days per unit.

    Unsupported units and null inputs return null. An unparseable period also returns null, or
    fails the job with ``errors="raise"``.
    """
    text = column(value)
    days = _parse_unit_days(text) * regexp_extract(
        text, _LEADING_COUNT_PATTERN, 1
    ).try_cast("long")
    if errors == "null":
        return days
    failed = is_unreadable_period(text)
    return apply_error_policy(
        days, errors, failed=failed, problem="unreadable period", text=text
    )


def period_status(value: ColumnOrName) -> Column:
    """Return ``ok``, or the reason :func:`period_days` is null: ``other_unit`` or ``unreadable``."""
    text = column(value)
    reasons = {
        "other_unit": _parse_unit_days(text).isNull(),
        "unreadable": is_unreadable_period(text),
    }
    return first_matching_label(reasons, otherwise="ok")
