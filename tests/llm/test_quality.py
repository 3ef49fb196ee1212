"""Test quality metrics against a Python reference and the likelihood ratio on held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from recordflow.llm import queries
from recordflow.llm.quality import LikelihoodRatio, evaluate_quality
from recordflow.llm.screen import filter_by_keys
from recordflow.sources.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import physical_plan, to_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatio((0,))


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def reference_buckets(text: str, num_buckets: int) -> list[int]:
    tokens, hashes = [word.encode() for word in words(text)], []
    for word, next_word in zip(tokens, [*tokens[1:], b""]):
        hashes += [
            unigram_hash := xxh64_intdigest(word, 42),
            xxh64_intdigest(next_word, unigram_hash),
        ]
    return [value % num_buckets for value in hashes]


def test_metrics_match_reference_on_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab# \n\r", k=rng.randrange(300))) for _ in range(200)]
    distinct = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct,
        distinct[:49],
        ["x"] * 50 + distinct,
        ["x"] * 51 + distinct,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *noise,
        *map(" ".join, boundary_cases),
        LONG_TEXT,
        "la la\n" * 50_000,
    ]
    scored_df = evaluate_quality(
        with_clashing_columns(documents(spark, texts)), NEUTRAL_MODEL
    )
    rows = sorted(
        to_tuples(scored_df.select("doc_id", *METRIC_COLUMNS, "kept", "_words"))
    )
    assert [row[1:-2] for row in rows] == [reference_metrics(text) for text in texts]
    assert all(row[-2:] == (not row[-3], "extra") for row in rows)


def test_scores_equal_mean_multinomial_log_likelihood_ratio(spark):
    good = [prose(seed) for seed in range(30)]
    texts = [
        *good,
        *(prose(seed).replace(" ", " | ") for seed in range(30, 40)),
        prose(99),
    ]
    model = LikelihoodRatio.fit(
        documents(spark, good), documents(spark, texts), "text", 256, 1.0
    )
    scored_df = evaluate_quality(documents(spark, texts), model)
    _, scores, kept_flags = zip(
        *sorted(to_tuples(scored_df.select("doc_id", "quality_score", "kept")))
    )

    target_counts = Counter(
        bucket for text in good for bucket in reference_buckets(text, 256)
    )
    raw_counts = Counter(
        [*range(256), *(b for text in texts for b in reference_buckets(text, 256))]
    )

    def log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + 256 * raw_prob)
            / (target_counts.total() + 256)
            / raw_prob
        )

    ngram_buckets = [reference_buckets(text, 256) for text in texts]
    expected = [
        sum(map(log_ratio, buckets)) / len(buckets) for buckets in ngram_buckets
    ]
    assert scores == pytest.approx(expected, abs=1e-4)
    assert kept_flags == (True,) * 30 + (False,) * 10 + (True,)


def test_falls_back_to_base_rules_without_trusted_text(spark):
    docs = documents(spark, [prose(1), None])
    empty_df = documents(spark, [])
    model = LikelihoodRatio.fit(empty_df, docs)
    scored_df = evaluate_quality(docs, model).select("quality_score", "kept")
    assert sorted(to_tuples(scored_df)) == [(0, False), (0, True)]
    assert (
        to_tuples(evaluate_quality(empty_df, LikelihoodRatio.fit(empty_df, empty_df)))
        == []
    )


def test_separates_high_and_low_quality_held_out_documents(spark, medium_tables):
    docs, labels = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    trusted_df = filter_by_keys(
        docs, labels.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id"
    )
    scored_df = evaluate_quality(docs, LikelihoodRatio.fit(trusted_df, docs)).join(
        labels, "doc_id"
    )
    held_out_df = scored_df.filter("doc_id % 3 = 0 AND n_words >= 50")
    retention_rates = dict(
        to_tuples(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.2


def make_good_and_junk_texts() -> tuple[list[str], list[str], str]:
    # Synthetic prose, junk and spam.
    good = [prose(seed) for seed in range(60)]
    junk = [f"{prose(seed, 60)} {prose(seed, 20, 'zz qx')}" for seed in range(60, 80)]
    return good, junk, prose(0, 400, "buy now win")


def test_duplicates_do_not_affect_weights_or_threshold(spark):
    good, junk, spam = make_good_and_junk_texts()
    corpus = [*good, *junk, spam]
    duplicates = good[:1] * 20
    baseline_model = LikelihoodRatio.fit(
        documents(spark, good), documents(spark, corpus)
    )
    duplicated_df = documents(spark, corpus + duplicates + [spam] * 50)
    assert (
        LikelihoodRatio.fit(documents(spark, good + duplicates), duplicated_df)
        == baseline_model
    )


def retained_ids_with_spam(spark, suffix: str) -> list[int]:
    """Return the ids retained from 60 good texts, 20 junk texts and 40 spam copies with ``suffix``."""
    good, junk, spam = make_good_and_junk_texts()
    texts = [*good, *junk, *(spam + suffix.format(n) for n in range(40))]
    docs = documents(spark, texts).repartition(2)
    model = LikelihoodRatio.fit(documents(spark, good), docs, "text", 4096, 1.0)
    return sorted(
        n
        for (n,) in to_tuples(
            evaluate_quality(docs, model).filter("kept").select("doc_id")
        )
    )


def test_filters_junk_when_a_third_of_rows_are_duplicate_spam(spark):
    assert retained_ids_with_spam(spark, "") == list(range(60))


@pytest.mark.xfail(
    strict=True, reason="near copies each count, so 1 junk text of the 20 stays"
)
def test_filters_junk_when_a_third_of_rows_are_near_duplicate_spam(spark):
    assert retained_ids_with_spam(spark, " offer{}") == list(range(60))


def test_plan_splits_text_once_without_shuffle_or_python_udfs(spark, small_tables):
    plan = physical_plan(queries.quality_verdicts(spark, small_tables).filter("kept"))
    assert plan.count("array_remove") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
