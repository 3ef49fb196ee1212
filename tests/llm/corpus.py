"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003spaces\x85stay\x1cinside",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301",
    "🦉 owls 🦉🦉 猫と犬 \x00 nul",
    "it's 12,345.6 <|endoftext|> they'LL  \r\n\r\n  end ",
    "1234 !!! ???",
]

# Names of the operators' output and internal columns, plus one name that needs quoting.
CLASHING_NAMES = (
    *(
        "id",
        "row",
        "row_number",
        "identity",
        "hash",
        "content",
        "kept",
        "fingerprint",
        "Score",
    ),
    *(
        "label",
        "features",
        "prediction",
        "probability",
        "position",
        "shard",
        "word",
        "bits",
    ),
    *(
        "host",
        "stack",
        "ids",
        "n_words",
        "blob_id",
        "findings",
        "document",
        "lang_pred",
        "count",
    ),
    *(
        "_row",
        "_word",
        "_bits",
        "_identity",
        "_blob",
        "_words",
        "_host",
        "_row_salt",
        "a.b `c`",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, length: int = 80, syllables: str = "ka lo mi ren tu sha vo ne pi dor"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(length)
    )


def insulting(seed: int) -> str:
    insult = ("gribbler", "snorfwit", "blatherskunk")[seed % 3]
    return f"{prose(seed, 30)} you {insult}! {prose(seed + 1000, 10 + seed % 90)}"


LONG_TEXT = prose(0, length=150_000)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit("extra").alias(name) for name in CLASHING_NAMES)
    return df.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("unsortable")
    )


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0
