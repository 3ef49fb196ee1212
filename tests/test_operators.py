"""Test the generic operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import col, when

from recordflow.errors import ColumnError
from recordflow.operators import cleaning, keys, ordering, profiling, sketches
from recordflow.operators.components import with_connected_components
from recordflow.operators.cooccurrence import find_frequent_pairs
from recordflow.operators.sampling import stratified_sample
from recordflow.operators.similarity import (
    build_exact_match_edges,
    build_single_edit_edges,
)
from recordflow.operators.timeline import as_of_join, build_scd2_history
from tests.support import to_multiset, make_df, settings, to_tuples


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_headers_are_normalised_unless_they_collide(spark):
    df = make_df(spark, "` ID ` string, `Book  No.` string", [])
    assert cleaning.normalize_headers(df).columns == ["id", "book__no."]
    with pytest.raises(ColumnError, match="collide"):
        cleaning.normalize_headers(df.toDF("Book Id", "book_id "))


def test_drops_incomplete_rows(spark):
    df = make_df(spark, "a string, b string", [("1", "x"), (" ", "NaN"), ("", "y")])
    assert to_tuples(cleaning.drop_incomplete_rows(df)) == [("1", "x")]
    assert to_tuples(cleaning.drop_incomplete_rows(df, ["a"])) == [
        ("1", "x"),
        (" ", None),
    ]
    with pytest.raises(ColumnError, match="'c'"):
        cleaning.drop_incomplete_rows(df, ["c"])


def test_key_occurring_three_times_counts_as_two_duplicates(spark):
    df = make_df(spark, "key bigint", [(1,), (1,), (1,), (2,), (None,), (None,)])
    assert to_tuples(keys.compute_key_statistics(df, ["key"])) == [(6, 2, 2, True)]
    assert to_tuples(keys.compute_key_statistics(df.limit(0), ["key"])) == [
        (0, 0, 0, False)
    ]
    assert to_tuples(keys.find_duplicate_key_rows(df, "key")) == [(1, 3)] * 3


def test_profiles_empty_table(spark):
    profile_df = profiling.profile_columns(make_df(spark, "`No.` string", []))
    assert to_tuples(profile_df) == [("No.", 0, 0, 0, 0, 0, None, None, None, 0)]


def test_ranks_and_sliding_medians_span_partitions(spark):
    values = random.Random(3).choices(range(40), k=300)
    df = make_df(spark, "id bigint, value bigint", enumerate(values)).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = to_tuples(
            ordering.with_descending_rank(df, "value", "id", "rank")
        )
        medians_df = ordering.with_sliding_median(
            df, ["id"], "value", 10, "median", block_rows=7
        )
        median_rows = to_tuples(medians_df)
    assert sorted(ranked_rows) == [
        (i, v, 1 + sum(other > v for other in values)) for i, v in enumerate(values)
    ]
    assert sorted(median_rows) == [
        (i, v, median_low(values[max(i - 10, 0) : i + 11]))
        for i, v in enumerate(values)
    ]


@pytest.fixture(params=[1, 40])
def segmented(request, spark):
    """Configure the session to split even a small timeline into ``request.param`` segments."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": str(request.param)}
    ):
        yield


@pytest.mark.usefixtures("segmented")
def test_scd2_history_and_as_of_join_across_segments(spark):
    rng = random.Random(4)
    start = datetime(2025, 1, 1)
    timestamps = [
        start + timedelta(minutes=m) for m in sorted(rng.sample(range(5000), 200))
    ]
    observations = [
        (1, timestamp, rng.choice("aaab")) for timestamp in [None, *timestamps]
    ]
    observations_df = make_df(
        spark, "key int, at timestamp_ntz, name string", observations
    )

    version_starts = [
        next(run) for _, run in groupby(observations, key=lambda row: row[2])
    ]
    assert to_multiset(
        build_scd2_history(observations_df, "key", "at", "name")
    ) == to_multiset(
        (1, version, current_row[2], current_row[1], next_row[1])
        for version, (current_row, next_row) in enumerate(
            pairwise([*version_starts, (1, None)]), start=1
        )
    )

    probes = [(1, start + timedelta(minutes=m)) for m in range(-90, 5200, 7)]
    probes += [(1, timestamps[9]), (1, None), (2, timestamps[9]), (None, timestamps[9])]
    probes_df = make_df(spark, "key int, moment timestamp_ntz", probes)

    def get_name_as_of(key, as_of):
        prior_names = [
            name
            for k, ts, name in observations[1:]
            if k == key and as_of and ts <= as_of
        ]
        return prior_names[-1] if prior_names else None

    joined_df = as_of_join(probes_df, observations_df, "key", "moment", ["at"])
    assert to_multiset(joined_df) == to_multiset(
        (*probe, get_name_as_of(*probe)) for probe in probes
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        list(pairwise(range(600)))
        + [(999, leaf) for leaf in range(600, 900)]
        + [(950, 950)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    labelled_df = with_connected_components(
        spark.range(1500), "id", make_df(spark, "a bigint, b bigint", edges)
    )
    nodes_by_component = {}
    for node, component in to_tuples(labelled_df):
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        range(1500), edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        a, b = sorted([a, b], key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(
            b[:i] + b[i + 1 :] == a for i in range(len(b))
        )

    rng = random.Random(6)
    texts = {"".join(rng.choices("ab🦉", k=length)) for length in range(40)}
    for _ in range(400):
        text = rng.choice(sorted(texts))
        pos = rng.randint(0, len(text))
        inserted = rng.choice(["", "c", "🦊", "cc"])
        texts.add(text[:pos] + inserted + text[pos + rng.randrange(3) :])
    texts = sorted(texts)
    df = make_df(spark, "id bigint, text string", enumerate(texts))
    edges = set(to_tuples(build_single_edit_edges(df, "id", "text")))
    nodes = range(len(texts))
    reference_edges = {
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_one_edit_apart(texts[a], texts[b])
    }
    assert edges <= reference_edges
    assert reference_components(nodes, edges) == reference_components(
        nodes, reference_edges
    )


def test_exact_match_edges_form_star_graph_instead_of_clique(spark):
    df = spark.range(100).withColumn("name", when(col("id") >= 10, "same"))
    assert to_multiset(build_exact_match_edges(df, "id", "name")) == to_multiset(
        (10, b) for b in range(11, 100)
    )


@pytest.mark.parametrize("small_basket", [1, 6, 1000])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 4, 6, 9, 14])) for _ in range(40)
    ]
    baskets.append(range(30))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket bigint, item bigint", rows), 4, small_basket
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, count) for pair, count in counts.items() if count >= 4
    )


def test_stratified_sample_is_deterministic_and_unbiased_for_duplicates(spark):
    rows = (
        [("large", -1)] * 3000
        + [("large", n) for n in range(3000)]
        + [("small", 1)] * 3
    )
    df = make_df(spark, "stratum string, value int", rows)
    sample = to_tuples(stratified_sample(df, "stratum", 400, seed=1))
    assert to_multiset(sample) == to_multiset(
        stratified_sample(df.repartition(7), "stratum", 400, seed=1)
    )
    assert to_multiset(sample) != to_multiset(
        stratified_sample(df, "stratum", 400, seed=2)
    )
    assert sorted(row[:3] for row in sample) == [
        *(("large", rank, 6000) for rank in range(1, 401)),
        *(("small", rank, 3) for rank in range(1, 4)),
    ]
    value_counts = Counter(value for stratum, *_, value in sample if stratum == "large")
    assert 160 <= value_counts.pop(-1) <= 240
    assert set(value_counts.values()) == {1}
    assert (
        0.38 <= sum(value < 1500 for value in value_counts) / len(value_counts) <= 0.62
    )


def test_frequent_value_counts_stay_within_error_bounds_on_sketch_overflow(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, -1).when(id_col < 1000, -2).when(id_col % 3 > 0, id_col)
    )
    df = spark.range(60_000, numPartitions=6).select(value_col.alias("value"))
    estimates = {
        value: n
        for _, value, n in to_tuples(sketches.find_frequent_values(df, ["value"], 100))
    }
    assert estimates.keys() == {"-1", "-2"}
    assert 600 <= estimates["-1"] <= 900 and 990 <= estimates["-2"] <= 1290


@pytest.mark.parametrize("size", [0, 3])
def test_frequent_values_exclude_nulls(spark, size):
    df = make_df(spark, "value string", [(None,)] * size)
    assert to_tuples(sketches.find_frequent_values(df, ["value"], 100)) == []


def test_bloom_filter_has_no_false_negatives(spark):
    bloom_filter_df = sketches.build_split_block_bloom_filter(
        spark.range(0, 40_000, 2), "id"
    )
    absent_keys = [
        key
        for (key,) in to_tuples(
            sketches.find_definitely_absent(spark.range(40_000), "id", bloom_filter_df)
        )
    ]
    assert all(key % 2 for key in absent_keys) and len(absent_keys) >= 0.995 * 20_000
    assert bloom_filter_df.count() < 20_000 / 25
    empty_filter_df = sketches.build_split_block_bloom_filter(spark.range(0), "id")
    assert (
        sketches.find_definitely_absent(spark.range(5), "id", empty_filter_df).count()
        == 5
    )
