"""Pre-filtering a join with a Bloom filter does not change its result."""

from __future__ import annotations

import pytest

from recordflow.operators import screening
from tests.support import NO_BROADCAST, to_multiset, settings


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("words", "key_type"), [(1, "bigint"), (64, "bigint"), (64, "int")]
)
def test_bloom_filter_join_matches_regular_join(
    spark, monkeypatch, how, words, key_type
):
    monkeypatch.setattr(screening, "_FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(id % 900, 7) AS key")
    keys_df = spark.range(400).selectExpr(
        f"{key_type}(nullif(id % 300 * 5, 10)) AS key"
    )
    with settings(spark, NO_BROADCAST):
        joined_df = screening.bloom_filter_join(df, keys_df, "key", how)
        assert to_multiset(joined_df) == to_multiset(
            df.join(keys_df, "key", how).select("id", "key")
        )
