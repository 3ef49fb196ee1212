"""Generate match candidates for each customer card from cards with the same or a similar name.

Each card is compared with one pool per name instead of pairwise. This keeps the number of
comparisons linear in the number of cards, whether a name has two holders or millions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from recordflow.functions.names import name_words
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.joins import lookup_join, join_lookups
from recordflow.operators.screening import bloom_filter_join
from recordflow.operators.similarity import single_edit_neighbours
from recordflow.operators.sizing import materialize_unless_small, repartition_if_needed
from recordflow.workspace import materialize

COMPARISON_KEYS = ["card", "pool"]

# Few people hold more cards than this, so further cards with a name are attributed to other people.
CARDS_PER_PERSON = 4

_ALPHABET_SIZE = 27


def card_names(customers: DataFrame) -> DataFrame:
    """Return each ``card`` with every ``name`` it has had, as normalised, sorted words."""
    names = customers.select(
        col("customer_pk").alias("card"),
        array_join(name_words("customer_name"), " ").alias("name"),
    )
    return drop_null_keys(names, "name").filter("name != ''").distinct()


def candidate_pools(names: DataFrame, n_cards: int) -> DataFrame:
    """Pair each ``card`` with each ``pool``: a name on other cards within one edit of its own.

    ``names`` is the output of :func:`card_names` and ``n_cards`` its row count. ``other_cards`` is
    the pool size excluding the card, and ``is_member`` is true if the card has had that name too.
    ``name_rarity`` is the log ratio of ``other_cards`` to the number of cards expected to agree as
    well by chance. If a card has several names, the ``name`` with the rarest agreement is used.
    """
    scored_names = materialize(_score_name_rarity(names, n_cards), "rated-names")
    candidates = lookup_join(names, _find_similar_names(scored_names), "name", "inner")
    is_exact = col("name") == col("pool")
    possible_typos = 2 * _ALPHABET_SIZE * length("name")
    evidence = struct(
        (col("rarity") - log(when(is_exact, 1).otherwise(possible_typos))).alias(
            "rarity"
        ),
        when(is_exact, "same").otherwise("one_typo").alias("name_agreement"),
        "name",
    )
    return (
        candidates.groupBy(*COMPARISON_KEYS, "holders")
        .agg(F.max(evidence).alias("evidence"), bool_or(is_exact).alias("is_member"))
        .withColumn("other_cards", col("holders") - col("is_member").cast("long"))
        .filter("other_cards > 0")
        .select(
            *COMPARISON_KEYS,
            "is_member",
            "other_cards",
            "evidence.name",
            "evidence.name_agreement",
            (col("evidence.rarity") + log("other_cards")).alias("name_rarity"),
        )
    )


def _score_name_rarity(names: DataFrame, n_cards: int) -> DataFrame:
    """Return each name's ``holders`` count and ``rarity`` (-log of its expected chance matches)."""
    name_counts = names.groupBy("name").agg(count("*").alias("holders"))
    words = name_counts.withColumn("word", explode(array_distinct(split("name", " "))))
    word_counts = words.groupBy("word").agg(F.sum("holders").alias("uses"))
    # A word found in no other name gets the probability of a random string of the same length.
    other_uses = col("uses") - col("holders")
    word_log_prob = when(other_uses > 0, log(other_uses / n_cards)).otherwise(
        -length("word") * math.log(_ALPHABET_SIZE)
    )
    log_expected_from_words = F.sum(word_log_prob) + math.log(max(n_cards, 1))
    log_excess_holders = log(col("holders") - CARDS_PER_PERSON)
    return (
        lookup_join(words, word_counts, "word")
        .groupBy(*name_counts.columns)
        .agg((-greatest(log_expected_from_words, log_excess_holders)).alias("rarity"))
    )


def _find_similar_names(scored_names: DataFrame) -> DataFrame:
    """Pair each ``name`` with itself and names one edit away, as ``pool`` with its ``holders``."""
    typos = (
        _find_letter_typos(scored_names)
        .union(_find_space_typos(scored_names))
        .distinct()
    )
    typos = materialize(typos, "typo-neighbours")
    source_rarity = scored_names.selectExpr("name AS a", "rarity AS own")
    fuzzy_matches = join_lookups(
        typos, {"a": source_rarity, "b": scored_names.withColumnRenamed("name", "b")}
    )
    fuzzy_matches = fuzzy_matches.select("a", "b", "holders", greatest("own", "rarity"))
    exact_matches = scored_names.selectExpr("name", "name AS pool", "holders", "rarity")
    return materialize(exact_matches.union(fuzzy_matches), "similar-names")


def _find_letter_typos(names: DataFrame) -> DataFrame:
    """Find names ``a`` and ``b`` that differ by one edit in a word, even if it reorders the words.

    Edits are computed on distinct words, which are far fewer than their occurrences. Each edit is
    applied only to the rarer word, so names with a common word don't fan out to all its typos.
    """
    words = materialize(
        _explode_name_words(names).groupBy("word").count(), "name-words"
    )
    words = words.select(struct("count", "word").alias("use"), "word")
    edits = single_edit_neighbours(words, "use", "word").filter("a < b")
    edits = materialize(edits.selectExpr("a.word", "b.word AS edited"), "word-edits")
    edited_name = array_join(sort_array(array_append("others", col("edited"))), " ")
    variants = lookup_join(_explode_name_words(names), edits, "word", "inner")
    variants = variants.select(col("name").alias("a"), edited_name.alias("b"))
    pairs = bloom_filter_join(variants, names.selectExpr("name AS b"), "b", "left_semi")
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _find_space_typos(names: DataFrame) -> DataFrame:
    """Find names ``a`` and ``b`` that differ by a space inserted or substituted for a letter."""
    word = col("word")
    split_pos = col("cut")
    n_replaced = col("replaced")
    parts = array(left(word, split_pos), substr(word, split_pos + n_replaced + 1))
    split_name = array_join(sort_array(concat("others", parts)), " ")
    known_words = _explode_name_words(names).select(word.alias("half"))
    splits = (
        _explode_name_words(names)
        .withColumn("cut", explode(sequence(lit(1), length(word))))
        .filter(split_pos < length(word))
        .withColumn("half", left(word, split_pos))
    )
    variants = (
        lookup_join(
            splits,
            materialize_unless_small(known_words.distinct()),
            "half",
            "left_semi",
        )
        .withColumn("replaced", explode(lit([0, 1])))
        .filter(split_pos + n_replaced < length(word))
        .select(col("name").alias("a"), split_name.alias("b"))
    )
    variants = materialize(variants, "parted-names")
    pairs = lookup_join(variants, names.selectExpr("name AS b"), "b", "left_semi")
    return pairs.union(pairs.select("b", "a"))


def _explode_name_words(names: DataFrame) -> DataFrame:
    """Explode each ``name`` into one row per distinct ``word``, with the sorted ``others``."""
    words, position = col("words"), col("place")
    other_words = concat(
        F.slice(words, 1, position - 1), F.slice(words, position + 1, size(words))
    )
    return (
        repartition_if_needed(names.select("name"))
        .withColumn("words", split("name", " "))
        .withColumn("word", explode(array_distinct(words)))
        .withColumn("place", array_position(words, col("word")).cast("int"))
        .select("name", "word", other_words.alias("others"))
    )
