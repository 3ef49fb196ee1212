"""Exact and fuzzy string matching, with an edge count linear in the input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from recordflow.functions.columns import column
from recordflow.operators.joins import lookup_join
from recordflow.operators.keys import find_duplicate_key_rows
from recordflow.operators.sizing import materialize_unless_small, repartition_if_needed
from recordflow.workspace import materialize

_PATTERN_COLUMNS = ("pattern_1", "pattern_2")


def build_exact_match_edges(rows: DataFrame, node: str, value: str) -> DataFrame:
    """Build edges ``a < b`` that connect all nodes with the same non-null ``value``.

    Each node is linked only to the smallest node in its group, rather than pairwise.
    """
    nodes = rows.select(column(node).alias("b"), column(value).alias("value")).dropna()
    groups = nodes.groupBy("value").agg(
        F.min("b").alias("a"), F.max("b").alias("largest")
    )
    duplicate_groups = materialize_unless_small(groups.filter("a < largest"))
    return (
        lookup_join(nodes, duplicate_groups, "value", "inner")
        .filter("a < b")
        .select("a", "b")
    )


def build_single_edit_edges(rows: DataFrame, node: str, text: str) -> DataFrame:
    """Build edges ``a < b`` between distinct strings at Levenshtein distance 1, by code point.

    Strings that share a wildcard pattern are all one edit apart, so linking each to the smallest
    node gives the same connected components as an all-pairs comparison.
    """
    min_node = F.min("b").over(Window.partitionBy(*_PATTERN_COLUMNS))
    return (
        _edit_patterns(rows, node, text)
        .select(min_node.alias("a"), "b")
        .filter("a < b")
    )


def single_edit_neighbours(rows: DataFrame, node: str, text: str) -> DataFrame:
    """Pair each node ``a`` with every other node ``b`` where any of their strings are one edit apart.

    The strings must be distinct. Matches per pattern are then bounded by the alphabet size, so a
    string's neighbour count is bounded by its length and the alphabet, regardless of input size.
    """
    matching_nodes = collect_set("b").over(Window.partitionBy(*_PATTERN_COLUMNS))
    return (
        _edit_patterns(rows, node, text)
        .withColumn("sharing", matching_nodes)
        .select(explode("sharing").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )


def _edit_patterns(rows: DataFrame, node: str, text: str) -> DataFrame:
    """Return each node, as ``b``, with the wildcard patterns its string may share with another.

    A pattern is the string with a wildcard replacing one code point or inserted at one position.

    Patterns are compared by two 64-bit hashes. Each string is first split into chunks, and
    wildcards are generated only for chunks whose surrounding prefix and suffix match another
    string's. This prunes most patterns, so a string of length n costs n^1.5 rather than n^2.
    """
    text_col = col("text")
    width = col("width")
    start = col("start")
    is_substitution = col("filled")
    chunk_size = ceil(sqrt(width)).cast("int")
    end = least(start + chunk_size, width)
    blocking_key = [width, start, left(text_col, start), right(text_col, width - end)]
    chunks = (
        repartition_if_needed(
            rows.select(column(node).alias("b"), column(text).alias("text"))
        )
        .withColumn("filled", explode(lit([0, 1])))
        .withColumn("width", length(text_col) + 1 - is_substitution)
        .filter(width > 0)
        .withColumn("start", explode(sequence(lit(0), width - 1, chunk_size)))
        .select(
            "b",
            is_substitution,
            xxhash64(*blocking_key).alias("outside_1"),
            xxhash64(*reversed(blocking_key)).alias("outside_2"),
            substr(text_col, start + 1, end - start - 1 + is_substitution).alias(
                "inside"
            ),
            (end - start).alias("blanks"),
        )
    )
    chunks = materialize(chunks, "stretches")
    candidates = find_duplicate_key_rows(chunks, "outside_1")
    pos = col("blank")
    pattern_parts = [
        pos,
        left("inside", pos),
        substr("inside", pos + 1 + is_substitution),
    ]
    return candidates.withColumn(
        "blank", explode(sequence(lit(0), col("blanks") - 1))
    ).select(
        "b",
        xxhash64("outside_1", *pattern_parts).alias("pattern_1"),
        xxhash64("outside_2", *pattern_parts).alias("pattern_2"),
    )
