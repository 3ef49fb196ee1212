"""Normalization of personal names for matching across formatting differences."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
)

from recordflow.functions.columns import ColumnOrName
from recordflow.functions.text import fold_text

# Maps each accented Latin letter to its ASCII base letter, derived from Unicode character names.
_ASCII_FOLDING_MAP = {
    letter: match[1].lower()
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if (
        match := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter, ""))
    )
}


def name_words(name: ColumnOrName) -> Column:
    """Split a name into sorted lowercase tokens without accents, punctuation or quoted nicknames."""
    folded = translate(
        fold_text(name),
        "".join(_ASCII_FOLDING_MAP),
        "".join(_ASCII_FOLDING_MAP.values()),
    )
    cleaned = regexp_replace(folded, r'"[^"]*"|\p{InCombiningDiacriticalMarks}', "")
    return sort_array(regexp_extract_all(cleaned, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
