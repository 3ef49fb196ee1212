"""Estimate the probability that a cardholder has another card with the same or a similar name.

This is a Fellegi-Sunter model fitted by expectation maximisation, so it needs no labelled cards.
Name agreement is weighted by how unlikely it is to occur by chance. Weights for borrowing
similarity are learned against negative samples of unrelated cards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    pmod,
    rint,
    xxhash64,
)

from recordflow.matching.borrowing import HABIT_LEVELS, compare_borrowing
from recordflow.matching.candidates import COMPARISON_KEYS, candidate_pools, card_names
from recordflow.workspace import materialize

NAME_LEVELS = ("same", "one_typo")

_EM_STEPS = 50
_COMPARISONS_PER_BUCKET = 10_000


@dataclass(frozen=True)
class MatchWeights:
    """Log-odds match weights for each feature and comparison level."""

    weights: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, patterns: pd.DataFrame, n_cards: int) -> MatchWeights:
        """Fit weights from a bounded-size table with the ``count`` of each comparison pattern."""
        candidates = patterns[patterns["is_candidate"]]
        negatives = patterns[~patterns["is_candidate"]]

        def smoothed_counts(
            pdf: pd.DataFrame, counts: pd.Series, feature: str, levels
        ) -> pd.Series:
            return (
                counts.groupby(pdf[feature]).sum().reindex(levels, fill_value=0) + 1.0
            )

        def level_probs(
            pdf: pd.DataFrame, counts: pd.Series, feature: str
        ) -> pd.Series:
            level_totals = smoothed_counts(pdf, counts, feature, HABIT_LEVELS[feature])
            return level_totals / level_totals.sum()

        expected_matches = candidates["count"] / 2
        for _ in range(_EM_STEPS):
            rates = smoothed_counts(
                candidates, expected_matches, "name_agreement", NAME_LEVELS
            ) / (n_cards + 1)
            weights = {"name_agreement": np.log(rates)}
            for habit in HABIT_LEVELS:
                u_probs = level_probs(negatives, negatives["count"], habit)
                weights[habit] = np.log(
                    level_probs(candidates, expected_matches, habit) / u_probs
                )
            evidence = sum(
                candidates[feature].map(weight) for feature, weight in weights.items()
            )
            expected_matches = candidates["count"] / (
                1 + np.exp(-evidence - candidates["name_rarity"])
            )
        return cls({feature: weight.to_dict() for feature, weight in weights.items()})

    def probability(self) -> Column:
        log_odds = col("name_rarity")
        for feature, weight in self.weights.items():
            weight_map = map_from_arrays(lit(list(weight)), lit(list(weight.values())))
            log_odds += weight_map[col(feature)]
        return 1 / (1 + exp(-log_odds))


def score_cards(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Score each card against every ``other_name`` within one typo of its own, in any word order.

    ``any_match_probability`` is the probability that its holder also has one of the ``other_cards``
    with that name, and ``match_probability`` is the probability per card. ``likeliest_pk`` is the
    card to review first. The result is deterministic regardless of partitioning.
    """
    names = materialize(card_names(customers), "card-names")
    n_cards = names.count()
    candidates = materialize(candidate_pools(names, n_cards), "candidate-pools")
    comparisons = materialize(_with_negative_samples(candidates), "comparisons")
    compared = materialize(
        compare_borrowing(comparisons, names, loans), "compared-cards"
    )
    rarity_bin = least(greatest(rint("name_rarity"), lit(-30)), lit(30))
    patterns = compared.groupBy(
        "is_candidate", "name_agreement", rarity_bin.alias("name_rarity"), *HABIT_LEVELS
    ).count()
    weights = MatchWeights.fit(
        patterns.toPandas().sort_values(patterns.columns), n_cards
    )
    # Round so that floating-point summation order does not affect the result.
    probability = F.round(weights.probability(), 9)
    return compared.where("is_candidate").select(
        col("card").alias("customer_pk"),
        "name",
        col("pool").alias("other_name"),
        "name_agreement",
        "other_cards",
        col("likeliest").alias("likeliest_pk"),
        *HABIT_LEVELS,
        probability.alias("any_match_probability"),
        (probability / col("other_cards")).alias("match_probability"),
    )


def _with_negative_samples(candidates: DataFrame) -> DataFrame:
    """Add about one negative sample per candidate by pseudo-randomly reassigning pools to cards."""
    row_hash = xxhash64(*COMPARISON_KEYS)
    bucket = pmod(row_hash, lit(candidates.count() // _COMPARISONS_PER_BUCKET + 1))
    random_pool = lag("pool").over(
        Window.partitionBy(bucket).orderBy(row_hash, *COMPARISON_KEYS)
    )
    negatives = (
        candidates.select("card", random_pool.alias("pool"))
        .dropna()
        .join(candidates, COMPARISON_KEYS, "left_anti")
        .withColumns({"is_candidate": lit(False), "is_member": lit(False)})
    )
    flagged_candidates = candidates.withColumn("is_candidate", lit(True))
    return flagged_candidates.unionByName(negatives, allowMissingColumns=True)
