"""Text cleaning helpers for missing values, whitespace, quotes and header names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from recordflow.functions.columns import ColumnOrName, built_once, column

# Null markers written by spreadsheets and data tools. Matched case-sensitively on the whole field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property, as a literal string and as a regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


@built_once
def _missing_literals() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]


def missing_to_null(value: ColumnOrName) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    text = column(value)
    return when(~text.isin(_missing_literals()), text)


def is_missing(value: ColumnOrName) -> Column:
    """Return true for null or a missing-value token. The result is never null."""
    return coalesce(column(value).isin(_missing_literals()), lit(True))


def fill_missing(value: ColumnOrName, fill_value: str) -> Column:
    """Replace null with ``fill_value``."""
    return coalesce(column(value), lit(fill_value))


def trim_text(value: ColumnOrName) -> Column:
    """Trim whitespace from both ends, including the tabs and non-breaking spaces ``trim`` keeps."""
    return btrim(column(value), lit(WHITE_SPACE))


def fold_text(value: ColumnOrName) -> Column:
    """Lowercase and trim the text and collapse whitespace, returning null if it is blank."""
    text = column(value)
    # Regex replacement is much more expensive than matching, so skip it for single-spaced ASCII.
    is_single_spaced_ascii = text.rlike(r"\A[!-~][ -~]*\z") & ~text.contains("  ")
    has_content = text.rlike(f"[^{WHITE_SPACE_PATTERN}]")
    collapsed = regexp_replace(text, f"{WHITE_SPACE_PATTERN}+", " ")
    return lower(trim(when(is_single_spaced_ascii, text).when(has_content, collapsed)))


def strip_quotes(value: ColumnOrName) -> Column:
    """Remove every double quote, not only an enclosing pair."""
    return replace(column(value), lit('"'), lit(""))


def character_count(value: ColumnOrName, character: str = '"') -> Column:
    """Count the occurrences of ``character`` in the text."""
    if len(character) != 1:
        raise ValueError(f"expected one character, not {character!r}")
    text = column(value)
    return (length(text) - length(replace(text, lit(character), lit("")))).cast("long")


def value_shape(value: ColumnOrName) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    return translate(
        column(value),
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "a" * len(string.ascii_letters),
    )


def normalize_name(header: str) -> str:
    """Convert a header to a column name: trim, lowercase and replace spaces with underscores."""
    return header.strip(WHITE_SPACE).lower().replace(" ", "_")


def normalized_name(header: ColumnOrName) -> Column:
    """Apply the :func:`normalize_name` rules to a column of headers."""
    return replace(lower(trim_text(header)), lit(" "), lit("_"))
