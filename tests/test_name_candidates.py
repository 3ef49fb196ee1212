"""Candidate generation pairs names at edit distance 1, regardless of word order."""

from __future__ import annotations

import random
from itertools import permutations
from unittest.mock import patch

from recordflow.matching import candidates
from recordflow.matching.candidates import candidate_pools, card_names
from tests.support import to_multiset, make_df


def pools(spark, names: list[str]):
    cards_df = make_df(
        spark, "customer_pk bigint, customer_name string", enumerate(names)
    )
    return to_multiset(
        candidate_pools(card_names(cards_df), len(names)).select("card", "pool")
    )


def test_finds_candidate_when_typo_changes_word_sort_order(spark):
    # Synthetic names.
    actual = pools(spark, ["anna berg carl", "xnna berg carl"])
    assert actual == to_multiset([(0, "berg carl xnna"), (1, "anna berg carl")])


def test_candidate_pools_match_brute_force_search(spark):
    # Synthetic names drawn from a small alphabet so that many are one edit apart.
    rng = random.Random(1)

    def generate_word() -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, 3)))

    def build_edit_patterns(name: str) -> set[str]:
        permuted_names = map(" ".join, permutations(name.split()))
        wildcard_spans = [
            (pos, width) for pos in range(len(name) + 1) for width in (0, 1)
        ]
        return {
            f"{text[:pos]}?{text[pos + width :]}"
            for text in permuted_names
            for pos, width in wildcard_spans
        }

    word_lists = (
        sorted(generate_word() for _ in range(rng.randint(1, 4))) for _ in range(400)
    )
    names = sorted(set(map(" ".join, word_lists)))
    patterns_by_name = {name: build_edit_patterns(name) for name in names}
    assert pools(spark, names) == to_multiset(
        (card_id, candidate)
        for card_id, name in enumerate(names)
        for candidate in names
        if candidate != name and patterns_by_name[name] & patterns_by_name[candidate]
    )


def test_edit_search_runs_once_per_distinct_word(spark):
    # Synthetic names: every combination of ten first and ten last names, plus one typo.
    names = [
        f"{first * 4} {last * 6}" for first in "abcdefghij" for last in "klmnopqrst"
    ]
    original_search = candidates.single_edit_neighbours
    with patch.object(
        candidates, "single_edit_neighbours", wraps=original_search
    ) as search_spy:
        actual = pools(spark, [*names, "zaaa kkkkkk"])
    assert actual == to_multiset([(0, "kkkkkk zaaa"), (100, "aaaa kkkkkk")])
    assert search_spy.call_args.args[0].count() == 21
