"""Column expressions for parsing integer IDs from strings.

IDs arrive as ``7``, ``007`` or, when exported from a spreadsheet, ``7.0``. Only the integer part is
cast, so an 18-digit ID is never converted to a float and keeps its full precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from recordflow.functions.columns import (
    ColumnOrName,
    OnError,
    apply_error_policy,
    column,
)
from recordflow.functions.text import is_missing

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"


def _parse_integer_part(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast("long"))


def exact_integer(value: ColumnOrName, errors: OnError = "null") -> Column:
    """Parse a whole number as a 64-bit integer, returning null if invalid or out of range.

    With ``errors="raise"``, fractions and other invalid values fail the job. Missing values still
    return null.
    """
    text = column(value)
    number = _parse_integer_part(text, _INTEGER_PATTERN)
    if errors == "null":
        return number
    failed = number.isNull() & ~is_missing(text)
    return apply_error_policy(
        number, errors, failed=failed, problem="not an integer", text=text
    )


def truncated_integer(value: ColumnOrName, errors: OnError = "null") -> Column:
    """Parse a number and truncate it toward zero, returning null if invalid or over 64 bits.

    With ``errors="raise"``, any input that would return null fails the job, even a missing value.
    """
    text = column(value)
    number = _parse_integer_part(text, _NUMBER_PATTERN)
    failed = number.isNull()
    return apply_error_policy(
        number, errors, failed=failed, problem="not a number", text=text
    )
