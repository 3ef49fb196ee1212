"""Exact deduplication by content hash, verified byte for byte. Uses only DataFrame functions.

Rows are grouped by a 128-bit hash, so the first pass shuffles only ids and hashes. Texts are then
compared within groups of more than one row, and rows with a hash collision are regrouped by their
full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from recordflow.functions.columns import ColumnOrName, column
from recordflow.llm.rows import (
    identity,
    materialize_with_row_ids,
    null_to_empty,
    dedup_sort_key,
)
from recordflow.llm.screen import BlockedBloomFilter, select_kept_documents
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize, materialize_if_nonempty

HASH_BYTES = 16


def collapse_whitespace(text_col: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space, and null with an empty string."""
    # Skip single spaces: they are by far the most common case and replacing them is a no-op.
    return regexp_replace(null_to_empty(text_col), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for every row.

    Texts of any length are hashed and compared after :func:`collapse_whitespace`, so null equals
    empty. Exactly one row per group is kept, even if entire rows are duplicated: one with the
    smallest id, nulls last. Empty input gives empty output, and other columns are ignored. Lowering
    ``hash_bytes`` causes more collisions but does not change the result.
    """
    flagged_df = _mark_duplicates(docs, id_col, text_col, hash_bytes)
    return flagged_df.select(
        col("identity.id").alias(id_col), "keep_id", "group_size", "kept", "sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return select_kept_documents(
        docs, _mark_duplicates(docs, id_col, text_col, hash_bytes), id_col, text_col
    )


def _mark_duplicates(
    docs: DataFrame, id_col: str, text_col: str, hash_bytes: int
) -> DataFrame:
    def hash_content(df: DataFrame) -> DataFrame:
        return (
            df.select(
                identity(id_col, text_col).alias("identity"),
                collapse_whitespace(text_col).alias("content"),
            )
            .withColumn("sha256", unhex(sha2("content", 256)))
            .withColumn("hash", substring("sha256", 1, hash_bytes))
        )

    by_hash_df = materialize(
        _with_group_representative(hash_content(docs).drop("content"), ["hash"]),
        "hash-groups",
    )
    candidate_filter = BlockedBloomFilter(
        by_hash_df.filter("group_size > 1"), col("identity.id")
    )
    candidates = hash_content(candidate_filter.split(docs, column(id_col))[0])
    # Partial aggregation deduplicates texts within each task before the shuffle.
    texts_per_hash = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize_if_nonempty(
        texts_per_hash.filter("count > 1"), "collisions"
    )
    if collisions is None:
        return by_hash_df

    by_text_df = _with_group_representative(
        lookup_join(candidates, collisions, "hash", "left_semi"), ["hash", "content"]
    )
    return lookup_join(by_hash_df, collisions, "hash", "left_anti").unionByName(
        by_text_df
    )


def _with_group_representative(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Annotate each row with its group's size and representative id, and flag the row to keep."""
    df = materialize_with_row_ids(df, "content-hashes")
    groups_df = df.groupBy(*group_cols).agg(
        F.min(dedup_sort_key()).alias("first"), count(lit(1)).alias("size")
    )
    duplicate_groups_df = materialize(groups_df.filter("size > 1"), "repeated-contents")
    representative = coalesce("first", dedup_sort_key())
    return lookup_join(
        df, duplicate_groups_df, group_cols, spread_by="row_number"
    ).select(
        "identity",
        "hash",
        "sha256",
        representative["id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (representative["row_number"] == col("row_number")).alias("kept"),
    )
