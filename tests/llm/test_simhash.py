"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from recordflow.llm import pigeonhole, queries
from recordflow.llm.hamming import find_hamming_edges
from recordflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from recordflow.sources.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import NO_BROADCAST, to_multiset, make_df, settings, to_tuples

ORIGINAL = prose(1, 1500)
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " more", "two words", "a b c d"],
        start=1,
    ),
    *((100 + n, f"{ORIGINAL} {prose(n, n % 9)}") for n in range(60)),
    *((200 + n, prose(n)) for n in range(40)),
    *[
        (7, "repeated row"),
        (7, "repeated row"),
        (None, "ONE"),
        (None, "no id"),
        (-1, ORIGINAL),
    ],
]


def reference_fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def components_within_distance(max_distance: int, fingerprints) -> set[frozenset]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def expected_dedup_results(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in sorted(rows, key=by_id)
    ]
    results = []
    for component in components_within_distance(
        2, {fingerprint for _, fingerprint in doc_fingerprints}
    ):
        members = [row for row in doc_fingerprints if row[1] in component]
        results += [
            (*row, members[0][0], rank == 0) for rank, row in enumerate(members)
        ]
    return results


def skewed_fingerprints() -> list[int]:
    """Generate fingerprints from random walks, plus a dense cluster that varies in only a few bits."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    variable_bits = rng.sample(range(64), 24)
    for _ in range(400):
        fingerprints.add(
            value
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
        )
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_limit"),
    [
        (2, None, 256),
        (2, 3, 4),
        (2, 2, 256),
        (2, 5, 20),
        (1, 1, 256),
        (3, None, 4),
        (0, None, 4),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, partitions, bucket_limit
):
    fingerprints = skewed_fingerprints()
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = to_tuples(
        find_hamming_edges(fingerprints_df, distance, partitions, bucket_limit)
    )
    assert reference_components(fingerprints, edges) == components_within_distance(
        distance, fingerprints
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((4, 50, 3)).cumsum(axis=2) ** 3
    feasible = [
        allocation
        for allocation in product(range(-1, 3), repeat=4)
        if sum(allocation) == 2 - 4 + 1
    ]
    for row, thresholds in enumerate(
        pigeonhole.allocate_thresholds(list(costs)).tolist()
    ):
        totals = [
            sum(costs[p, row, t] for p, t in enumerate(allocation) if t >= 0)
            for allocation in feasible
        ]
        assert tuple(thresholds) == feasible[np.argmin(totals)]


def test_groups_correlated_bits_and_skips_their_skewed_partition(spark):
    rng = random.Random(1)
    correlated_bits = list(range(0, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = {
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(2000)
    }
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    plan = pigeonhole.SearchPlan.fit(
        make_df(spark, "fingerprint bigint", zip(fingerprints.tolist())), 2
    )
    assert sorted(plan.partitions[0]) == correlated_bits
    assert {tuple(row) for row in plan.thresholds(fingerprints).tolist()} <= {
        (-1, 0, 1),
        (-1, 1, 0),
    }


def test_large_corpus_uses_wider_partitions():
    assert [pigeonhole.choose_partition_count(10**n, 2) for n in (5, 10)] == [3, 2]


def test_assigns_minimum_doc_id_in_each_component(spark):
    with settings(spark, NO_BROADCAST):
        actual = to_tuples(find_near_duplicates(make_df(spark, DOCS_SCHEMA, ROWS)))
    assert to_multiset(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == to_multiset(expected_dedup_results(ROWS))
    assert len({row[1] for row in actual if row[2] == -1}) > 5


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(
        (row[0], reference_fingerprint(row[1])) for row in to_tuples(deduplicated_df)
    ) == to_multiset(row[:2] for row in expected_dedup_results(ROWS) if row[3])


@pytest.mark.parametrize(("texts", "expected"), [([], []), ([None], [(0, 0, 0, True)])])
def test_handles_empty_and_single_row_input(spark, texts, expected):
    assert to_tuples(find_near_duplicates(documents(spark, texts))) == expected


def test_query_formats_fingerprints_as_hex(spark, small_tables):
    rows = to_tuples(
        read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    assert to_multiset(queries.near_duplicates(spark, small_tables)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected_dedup_results(rows)
    )
