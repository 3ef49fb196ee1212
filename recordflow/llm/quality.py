"""Quality rules and likelihood-ratio scoring against trusted text, using only DataFrame functions.

Unigrams and bigrams are hashed into buckets, and separate multinomials are fitted on the trusted
documents and the raw corpus (Xie et al., 2023). A document's score is the mean log ratio of the two
over its n-grams: near 0 for typical text, and negative for content that is rare in trusted text.

Exact duplicates are counted once, so they do not affect scores. Large numbers of near-duplicates
still shift all other scores, so the threshold is calibrated on the trusted scores, which shift too.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recordflow.functions.columns import unused_column_name
from recordflow.llm.rows import merge_result_columns, null_to_empty, split_words
from recordflow.llm.screen import BlockedBloomFilter
from recordflow.workspace import materialize

# Log ratios are fixed-point integers at this scale, so their sums are exact on every machine.
_UNITS_PER_NAT = 10_000
_WINDOW_SIZE = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    If ``min_score`` is None, the likelihood ratio's fitted threshold is used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float | None = None


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratios of each hash bucket's probability in trusted text to that in the corpus.

    Texts scoring below ``threshold`` are considered dissimilar to the trusted set.
    """

    weights: tuple[int, ...]
    threshold: float = -math.inf

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        corpus: DataFrame,
        text: str = "text",
        num_buckets: int = 1 << 14,
        smoothing: float = 10.0,
        quantile: float = 0.01,
        min_words: int = QualityRules.min_words,
    ) -> LikelihoodRatio:
        """Fit on all n-grams in the distinct texts of both inputs, collecting only totals.

        The trusted multinomial is smoothed towards the raw one with ``smoothing`` pseudo-counts per
        bucket, so a small trusted set gives conservative scores and an empty one gives all zeros.

        The threshold is the ``quantile`` of the scores of all trusted texts with at least
        ``min_words`` words. Roughly that fraction of good text falls below it, or 1 in n + 1 for a
        small set of n trusted texts.
        """
        trusted = materialize(
            trusted.select(null_to_empty(text).alias("text")), "trusted-texts"
        )
        trusted = _distinct_texts(trusted, "text")
        target_counts = _bucket_counts(trusted, num_buckets)
        raw_counts = [
            count + 1
            for count in _bucket_counts(_distinct_texts(corpus, text), num_buckets)
        ]
        prior = smoothing * num_buckets
        target_total = sum(target_counts)
        raw_total = sum(raw_counts)

        def compute_weights(counts: list[int]) -> tuple[int, ...]:
            ratios = (
                (target_count * raw_total / raw_count + prior) / (target_total + prior)
                for target_count, raw_count in zip(counts, raw_counts)
            )
            return tuple(round(math.log(ratio) * _UNITS_PER_NAT) for ratio in ratios)

        # Calibrate on leave-one-out counts; otherwise trusted n-grams would inflate their own
        # scores and equally good unseen text would fall below the threshold.
        leave_one_out_model = cls(
            compute_weights([max(count - 1, 0) for count in target_counts])
        )
        return cls(
            compute_weights(target_counts),
            _score_quantile(trusted, leave_one_out_model, quantile, min_words),
        )

    def score(self, words: Column) -> Column:
        """Return the mean log ratio of the n-grams in ``words``, or 0 if there are none."""
        # Spark constant-folds this into one array; a literal per weight would be much slower.
        weights = from_json(lit(json.dumps(self.weights)), "array<bigint>")

        def score_word(word: Column, index: Column) -> Column:
            unigram_bucket, bigram_bucket = _n_gram_buckets(
                word, get(words, index + 1), len(self.weights)
            )
            return weights[unigram_bucket] + weights[bigram_bucket]

        n_gram_count = 2.0 * greatest(size(words), lit(1))
        return _array_sum(transform(words, score_word)) / (
            n_gram_count * _UNITS_PER_NAT
        )


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    text: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add full-text quality metrics and a pass/fail flag to each document, without a shuffle.

    - ``n_words``, ``word_chars``: word count (split on ASCII whitespace) and total word length;
    - ``n_symbols``: number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a repeated three-word window;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``quality_score``: the likelihood-ratio score;
    - ``kept``: whether the base rules pass and the score meets the threshold.

    Null and empty texts get 0 for every metric and therefore fail. A text of n words takes
    O(n log n) time. Identical texts get identical results, empty input returns no rows, and
    existing columns with these names are replaced.
    """
    words_col, hashes_col, candidates_col, starts_col, metrics_col = (
        unused_column_name(docs, base_name)
        for base_name in ("words", "hashes", "suspects", "starts", "measures")
    )
    # Each step references the previous column more than once, so Spark evaluates it once per row
    # instead of once per array element.
    metrics_df = (
        docs.withColumn(words_col, split_words(text))
        .withColumn(hashes_col, _sorted_window_hashes(col(words_col)))
        .withColumn(
            candidates_col, _candidate_repeat_windows(col(words_col), col(hashes_col))
        )
        .withColumn(starts_col, _repeated_starts(col(candidates_col)))
        .withColumn(
            metrics_col,
            _quality_metrics(
                null_to_empty(text), col(words_col), col(starts_col), model
            ),
        )
    )
    results = {
        name: col(metrics_col)[name]
        for name in metrics_df.schema[metrics_col].dataType.names
    }
    results["base_failed"] = (results["n_words"] < rules.min_words) | (
        100 * results["n_repeat_words"] > rules.max_repeat_percent * results["n_words"]
    )
    threshold = model.threshold if rules.min_score is None else rules.min_score
    results["kept"] = ~results["base_failed"] & (results["quality_score"] >= threshold)
    # The explode blocks predicate pushdown; otherwise a filter on `kept` would inline every step
    # into its lambdas.
    metrics_df = metrics_df.withColumn(metrics_col, explode(array(metrics_col)))
    return metrics_df.select(*merge_result_columns(docs, results))


def _n_gram_buckets(word: Column, next_word: Column, num_buckets: int) -> list[Column]:
    """Return a word's unigram and bigram buckets; the last word is paired with an empty string."""
    hashes = (xxhash64(word), xxhash64(word, null_to_empty(next_word)))
    return [pmod(value, lit(num_buckets)).cast("int") for value in hashes]


def _distinct_texts(docs: DataFrame, text: str) -> DataFrame:
    """Deduplicate ``text``, shuffling and comparing only texts whose hash may be duplicated."""
    hashed_df = docs.select(null_to_empty(text).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    duplicate_hashes_df = hashed_df.groupBy("hash").count().filter("count > 1")
    candidates_df, unique_df = BlockedBloomFilter(
        duplicate_hashes_df, col("hash")
    ).split(hashed_df, col("hash"))
    return unique_df.select("text").union(candidates_df.select("text").distinct())


def _score_quantile(
    texts: DataFrame, model: LikelihoodRatio, quantile: float, min_words: int
) -> float:
    """Return the nearest-rank quantile of the scores.

    Scores are floored to fixed-point units, so the range of the weights bounds the histogram size.
    """
    words = col("words")
    scaled_score = when(
        size(words) >= min_words, floor(model.score(words) * _UNITS_PER_NAT)
    )
    scores_df = texts.select(split_words("text").alias("words")).select(
        scaled_score.alias("units")
    )
    histogram = dict(scores_df.groupBy("units").count().collect())
    histogram.pop(None, None)
    target_rank = quantile * sum(histogram.values())
    scores = sorted(histogram)
    cumulative_counts = zip(scores, accumulate(map(histogram.get, scores)))
    return next(
        (
            score / _UNITS_PER_NAT
            for score, count in cumulative_counts
            if count >= target_rank
        ),
        -math.inf,
    )


def _bucket_counts(texts: DataFrame, num_buckets: int) -> list[int]:
    bucket_cols = _n_gram_buckets(
        col("word"), get("words", col("index") + 1), num_buckets
    )
    counts = dict(
        texts.select(split_words("text").alias("words"))
        .select("words", posexplode_outer("words").alias("index", "word"))
        .filter(col("word").isNotNull())
        .select(explode(array(*bucket_cols)).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _quality_metrics(
    text: Column, words: Column, starts: Column, model: LikelihoodRatio
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # To avoid double-counting overlaps, each window counts only words before the next one starts.
    covered_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_SIZE))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _array_sum(covered_counts),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return struct(*count_cols, model.score(words).alias("quality_score"))


def _word_window(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(_WINDOW_SIZE)]


def _sorted_window_hashes(words: Column) -> Column:
    """Pack each window's hash (high bits) and start (low bits) into a long, and sort the result.

    Longs sort much faster than strings.
    """
    num_windows = size(words) - (_WINDOW_SIZE - 1)
    starts = when(num_windows > 0, sequence(lit(0), num_windows - 1)).otherwise(array())

    def encode_window(start: Column) -> Column:
        return shiftleft(
            xxhash64(*_word_window(words, start)), _POSITION_BITS
        ).bitwiseOR(start)

    return sort_array(transform(starts, encode_window))


def _candidate_repeat_windows(words: Column, hashes: Column) -> Column:
    """Return the windows with duplicate hashes as sorted (``words``, ``start``) structs."""

    def decode_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        window = concat_ws(" ", *_word_window(words, start))
        return struct(window.alias("words"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return sort_array(transform(candidates, decode_window))


def _repeated_starts(windows: Column) -> Column:
    return sort_array(
        _filter_adjacent_duplicates(windows, lambda window: window["words"])["start"]
    )


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        previous_key, next_key = (
            key(get(sorted_items, index + offset)) for offset in (-1, 1)
        )
        return (key(item) == previous_key) | (key(item) == next_key)

    return F.filter(sorted_items, has_adjacent_duplicate)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
