"""Column expressions for day-first date parsing, durations and derived flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    datediff,
    floor,
    format_string,
    hour,
    lit,
    lpad,
    make_dt_interval,
    regexp_replace,
    when,
)

from recordflow.functions.columns import ColumnOrName, column
from recordflow.functions.text import WHITE_SPACE_PATTERN, strip_quotes

_DAY_MONTH_YEAR = "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"


def _parse_date_with_pattern(text: Column, pattern: str) -> Column:
    # One regex validates the format and reorders the parts; non-matching text becomes "--". Unlike
    # to_date, the cast is independent of the session time zone and time parser policy.
    return regexp_replace(text, rf"(?s)\A(?:{pattern}|.*)\z", "$3-$2-$1").try_cast(
        "date"
    )


def day_first_date(value: ColumnOrName) -> Column:
    """Parse an exact ``day/month/year`` string, returning null for other text or invalid dates."""
    return _parse_date_with_pattern(column(value), _DAY_MONTH_YEAR)


def unquoted_date(value: ColumnOrName) -> Column:
    """Remove all double quotes, then parse with :func:`day_first_date`."""
    return day_first_date(strip_quotes(value))


def cleaned_date(value: ColumnOrName) -> Column:
    """Parse like :func:`day_first_date`, ignoring double quotes and surrounding whitespace."""
    padding = f"{WHITE_SPACE_PATTERN}*+"
    return _parse_date_with_pattern(
        strip_quotes(value), padding + _DAY_MONTH_YEAR + padding
    )


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if the date is invalid."""
    return format_string("%04d-%d-%d", year, month, day).try_cast("date")


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or null if either is null."""
    return datediff(column(end), column(start)).cast("long")


def overdue_flag(duration: ColumnOrName, max_duration: ColumnOrName) -> Column:
    """Return true if ``duration`` exceeds ``max_duration``. Null inputs return false."""
    return coalesce(column(duration) > column(max_duration), lit(False))


def overdue_label(duration: ColumnOrName, max_duration: ColumnOrName) -> Column:
    """Format :func:`overdue_flag` as ``Yes`` or ``No``."""
    return when(overdue_flag(duration, max_duration), "Yes").otherwise("No")


def date_order_flag(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return true if ``end`` is before ``start``. Null inputs return false."""
    return coalesce(column(end) < column(start), lit(False))


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(column(date)) * 12 + F.month(column(date)) - 1


def year_label(month: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``YYYY``."""
    return lpad(floor(column(month) / 12).cast("string"), 4, "0")


def month_label(month: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``YYYY-MM``, or ``unknown`` if it is null."""
    month_of_year = lpad((column(month) % 12 + 1).cast("string"), 2, "0")
    return coalesce(concat(year_label(month), lit("-"), month_of_year), lit("unknown"))


def period_labels(month: ColumnOrName) -> Column:
    """Return the reporting periods for a :func:`month_number`: its month, its year and ``all``."""
    return array_compact(array(month_label(month), year_label(month), lit("all")))


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, independent of the session time zone."""
    midnight = column(moment).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(column(moment)))
