"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Lexicons are learnt from the labels, so the model works in any language with labelled data. Training
features are computed out-of-fold, using lexicons learnt from the other folds; otherwise the trees
would overfit to rare words in toxic texts. One fold is held out from the trees for calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    ln,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from recordflow.functions.columns import column
from recordflow.llm.batches import map_slices, cache_per_worker, flat_map_slices
from recordflow.llm.rows import merge_result_columns, null_to_empty, split_words
from recordflow.llm.toxicity_features import (
    FEATURES,
    TERM_KINDS,
    Lexicon,
    count_terms,
    extract_features,
)
from recordflow.operators.cleaning import prevent_filter_pushdown
from recordflow.workspace import materialize

THRESHOLD = 0.7

_FOLDS = 5
# Lexicon views 0 to _FOLDS - 1 each exclude the corresponding fold; the last view uses all folds.
_ALL_FOLDS = _FOLDS
_MIN_EVIDENCE = 4.0
_MIN_PRECISION = 0.6
# Weight of the raw tree probability, blended in to break ties on isotonic calibration plateaus.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` caps the hash-based sample and ``max_terms`` the lexicons."""

    max_rows: int = 50_000
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``scorer`` holds calibrated trees; if None, scores are ``base_rate``."""

    lexicons: dict[str, Lexicon]
    scorer: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit a model on the ``docs`` whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

        Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Exact
        and near-duplicate texts are approximately deduplicated. If only one class remains, every
        text gets that class as its score; if no examples remain, every score is 0.
        """
        examples = _sample_training_examples(docs, labels, key, text, label, training)
        class_counts = np.zeros((_FOLDS, 2), np.int64)
        for fold, toxic, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, toxic] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.sum(axis=0).all():
            return cls({}, None, base_rate)

        lexicons = _learn_lexicons(examples, class_counts, training.max_terms)
        features = _build_feature_vector(examples, lexicons, col("text"), col("fold"))
        features_df = examples.select(
            "lot", "fold", "label", features.alias("features")
        )
        features_df = materialize(features_df, "toxicity-features")
        # Sort the bounded sample so that training is reproducible on any cluster.
        features_df = features_df.orderBy("lot", "label").limit(training.max_rows)
        use_holdout = class_counts[0].all() and class_counts[1:].sum(axis=0).all()
        return cls(lexicons, _fit_scorer(features_df, use_holdout, training), base_rate)

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1, and ``predicted``: 1 at or above ``threshold``, else 0.

        Scores depend only on the full text, with null treated as empty. Empty input yields empty
        output, and output columns replace same-named input columns. No shuffle is required.
        """
        # Nest the input columns in a struct to avoid name collisions with those MLlib adds.
        nested_docs = docs.select(
            struct("*").alias("row"), null_to_empty(text).alias("text")
        )
        if self.scorer is None:
            scored = nested_docs.withColumn("score", lit(self.base_rate))
        else:
            features = _build_feature_vector(
                nested_docs, self.lexicons, col("text"), lit(_ALL_FOLDS)
            )
            scored = self.scorer.transform(nested_docs.withColumn("features", features))
            raw_probability = vector_to_array("probability")[1]
            blended_score = (1 - _TIE_BREAK) * col(
                "calibrated"
            ) + _TIE_BREAK * raw_probability
            scored = prevent_filter_pushdown(
                scored.select("row", blended_score.alias("score")), "score"
            )
        results = {
            "score": col("score"),
            "predicted": (col("score") >= threshold).cast("int"),
        }
        return scored.select(*merge_result_columns(docs, results, inside="row"))

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that :meth:`score` below ``threshold``, with all columns unchanged."""
        nested_docs = docs.select(
            struct("*").alias("document"), column(text).alias("text")
        )
        return (
            self.score(nested_docs, "text", threshold)
            .filter("predicted = 0")
            .select("document.*")
        )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    training: TrainingConfig,
) -> DataFrame:
    """Materialize a sample with ``text``, ``label``, a MinHash (``lot``) and its derived ``fold``."""
    sampled_labels = (
        labels.select(column(key).alias("id"), column(label).cast("int").alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(training.seed), "id"), "id")
        .limit(training.max_rows)
    )
    texts = docs.select(column(key).alias("id"), null_to_empty(text).alias("text"))
    texts = texts.join(broadcast(sampled_labels), "id").withColumn(
        "words", split_words("text")
    )
    # Deduplicate by the MinHash of word trigrams, which near-duplicates usually share. Otherwise,
    # every word in a heavily duplicated toxic text would appear toxic.
    trigram_hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    examples = (
        texts.select(array_min(trigram_hashes).alias("lot"), "label", "text")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("lot"), lit(_FOLDS)).cast("int"))
    )
    return materialize(examples, "toxicity-examples")


def _learn_lexicons(
    examples: DataFrame, class_counts: np.ndarray, max_terms: int
) -> dict[str, Lexicon]:
    """Learn terms that indicate toxicity in any view; ``class_counts`` is by fold and label."""
    num_groups = class_counts.size

    def count_batch_terms(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        group_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        return count_terms(batch["text"], group_ids, num_groups).to_batches()

    def compute_evidence(view: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != view]
        clean_count, toxic_count = (
            sum(col("texts")[2 * fold + label] for fold in folds) for label in (0, 1)
        )
        base_rate = (class_counts[folds, 1].sum() + 1) / (class_counts[folds].sum() + 2)
        return _term_evidence(clean_count, toxic_count, float(base_rate))

    terms = (
        flat_map_slices(
            examples, count_batch_terms, "kind string, term string, texts array<bigint>"
        )
        .filter("term != ''")
        .groupBy("kind", "term")
        .agg(
            array(*(F.sum(col("texts")[group]) for group in range(num_groups))).alias(
                "texts"
            )
        )
        .select(
            "kind",
            "term",
            array(*map(compute_evidence, range(_FOLDS + 1))).alias("evidence"),
        )
        .filter(array_max("evidence") > 0)
        .orderBy(array_max("evidence").desc(), "kind", "term")
        .limit(max_terms)
        .toArrow()
    )
    lexicons = {}
    for kind in TERM_KINDS:
        kind_terms = terms.filter(pc.equal(terms["kind"], kind))
        weights = (
            pc.list_flatten(kind_terms["evidence"]).to_numpy().reshape(-1, _FOLDS + 1)
        )
        lexicons[kind] = Lexicon(kind_terms["term"].combine_chunks(), weights)
    return lexicons


def _term_evidence(
    clean_count: Column, toxic_count: Column, base_rate: float
) -> Column:
    """Return a term's log-likelihood ratio against ``base_rate``, or 0 if below the thresholds."""
    toxic_rate = try_divide(toxic_count, toxic_count + clean_count)
    log_ratio = toxic_count * ln(toxic_rate / base_rate) + coalesce(
        clean_count * ln((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    is_precise = toxic_rate >= base_rate + _MIN_PRECISION * (1 - base_rate)
    return when(
        is_precise & (toxic_count > 1) & (log_ratio >= _MIN_EVIDENCE), log_ratio
    ).otherwise(0.0)


def _build_feature_vector(
    df: DataFrame, lexicons: dict[str, Lexicon], text: Column, view: Column
) -> Column:
    get_lexicons = cache_per_worker(df.sparkSession, dict, lexicons)

    def extract_batch_features(texts: pa.Array, views: pa.Array) -> pa.Array:
        values = extract_features(texts, views.to_numpy(), get_lexicons())
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return array_to_vector(
        map_slices(extract_batch_features, "array<double>", text, view)
    )


def _fit_scorer(
    features_df: DataFrame, use_holdout: bool, training: TrainingConfig
) -> PipelineModel:
    """Fit and calibrate the trees, holding out fold 0 if it and the rest each have both classes."""
    gbt = GBTClassifier(
        maxIter=training.trees,
        maxDepth=training.depth,
        stepSize=0.2,
        seed=training.seed,
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    gbt_model = gbt.fit(features_df.filter("fold > 0") if use_holdout else features_df)
    calibration_df = features_df.filter("fold = 0") if use_holdout else features_df
    return PipelineModel([gbt_model, isotonic.fit(gbt_model.transform(calibration_df))])
