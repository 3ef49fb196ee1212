"""Tests that the Bloom filter used to reduce shuffles never changes results, even when saturated."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from recordflow.llm.exact_dedup import drop_exact_duplicates
from recordflow.llm.screen import BlockedBloomFilter, filter_by_keys
from tests.llm.corpus import documents
from tests.support import to_multiset, make_df, to_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    candidates_df, rejected_df = BlockedBloomFilter(
        df.filter("id % 10 = 0"), col("id")
    ).split(df, col("id"))
    assert rejected_df.filter("id % 10 = 0").isEmpty()
    assert (
        candidates_df.count() + rejected_df.count() == 100_000
        and candidates_df.count() < 10_100
    )


@pytest.mark.parametrize("words", [1, 8])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, words):
    monkeypatch.setattr("recordflow.llm.screen.SCREEN_WORDS", words)
    docs = make_df(spark, "doc_id bigint", zip([*range(500), None, 3]))
    keys_df = make_df(spark, "doc_id int", zip([*range(0, 600, 3), None, 3]))
    assert to_multiset(filter_by_keys(docs, keys_df, "doc_id")) == to_multiset(
        zip([*range(0, 500, 3), 3])
    )
    deduplicated_df = drop_exact_duplicates(
        documents(spark, [str(n % 300) for n in range(500)])
    )
    assert sorted(to_tuples(deduplicated_df)) == [(n, str(n)) for n in range(300)]
