"""Test toxicity features against hand-computed values and scoring on held-out texts. Insults are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, when

from recordflow.llm import queries
from recordflow.llm.toxicity import ToxicityModel, TrainingConfig
from recordflow.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    count_terms,
    extract_features,
)
from recordflow.sources.tables import read_table
from recordflow.workspace import scratch_scope
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, to_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark_session) -> ToxicityModel:
    texts = [insulting(n) if n % 5 == 0 else prose(n, 40 + n % 90) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (2, 7),
    ]
    # These near-duplicates must not cause the benign word "marmalade" to be learned as toxic.
    texts += [f"{insulting(0)} marmalade {n}" for n in range(200)]
    labels += [(n, 1) for n in range(400, 600)]
    with scratch_scope(spark_session):
        docs = with_clashing_columns(documents(spark_session, texts))
        return ToxicityModel.fit(docs, make_df(spark_session, LABELS_SCHEMA, labels))


def test_features_match_hand_computed_values():
    lexicons = {
        "word": Lexicon(
            pa.array(["gribbler", "meh"]), np.array([[20.0, 0], [5.0, 5.0]])
        ),
        "stem": Lexicon(pa.array(["gribb"]), np.array([[6.0, 0]])),
    }
    texts = [
        "YOU utter gr1bbler!! meh",
        "gribbler",
        "you",
        "",
        "g.r.i.b.b.l.e.r gribbleeer",
    ]
    rows = extract_features(
        pa.array([*texts, "gribbler"]), np.array([0, 0, 0, 0, 0, 1]), lexicons
    )
    shouting, single_word, _, empty, obfuscated, other_view = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert shouting == pytest.approx(
        {
            "word_strong_density": 1 / 4,
            "word_weak_density": 1 / 4,
            "word_strong_hits": 1,
            "word_top_evidence": 20,
            "stem_strong_density": 0,
            "stem_weak_density": 1 / 4,
            "stem_strong_hits": 0,
            "stem_top_evidence": 6,
            "second_person_density": 1 / 4,
            "second_person_proximity": 1 / 2,
            "capital_rate": 3 / 21,
            "shouted_word_rate": 1 / 4,
            "punctuation_rate": 2 / 21,
            "exclamation_rate": 2 / 21,
            "obfuscation_rate": 1 / 4,
            "log_words": math.log(4),
        }
    )
    assert (
        single_word["word_strong_hits"],
        single_word["second_person_proximity"],
    ) == (1, 0)
    assert (obfuscated["word_strong_hits"], obfuscated["obfuscation_rate"]) == (2, 1)
    assert not any(empty.values()) and not any(other_view.values())


def test_terms_are_counted_once_per_text():
    term_counts = count_terms(
        pa.array(["Reading, reading reader", "reader"]), np.array([0, 1]), 2
    )
    assert {
        (kind, term): doc_counts for kind, term, doc_counts in to_tuples(term_counts)
    } == {
        ("word", "reading"): [1, 0],
        ("word", "reader"): [1, 1],
        ("stem", "readi"): [1, 0],
        ("stem", "reade"): [1, 1],
    }


def test_detects_unseen_toxic_texts_without_false_positives(spark, model):
    toxic = [*map(insulting, range(700, 720)), f"{prose(1)} you SN0RFW1T"]
    toxic.append(f"{LONG_TEXT} you gribbler!")
    clean = [
        *map(prose, range(720, 760)),
        *EDGE_CASE_TEXTS * 2,
        LONG_TEXT,
        f"{prose(2)} marmalade",
    ]
    scored_df = model.score(with_clashing_columns(documents(spark, toxic + clean)))
    rows = sorted(
        to_tuples(scored_df.select("doc_id", "score", "predicted", "features"))
    )
    assert [row[2] for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= score <= 1 and extra == "extra" for _, score, _, extra in rows)


def test_drop_toxic_preserves_clean_rows_and_schema(spark, model):
    clean = [(1, prose(1)), (1, prose(1)), (None, None)]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [*clean, (1, insulting(1))])
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean)
    assert to_tuples(model.drop_toxic(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("labels", "max_rows", "scores"),
    [([], 9, {0}), ([(0, 1), (1, 1)], 9, {1}), ([(0, 0), (1, 1)], 1, {0, 1})],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, max_rows, scores):
    docs = documents(spark, ["some text", None, "more"])
    model = ToxicityModel.fit(
        docs, make_df(spark, LABELS_SCHEMA, labels), training=TrainingConfig(max_rows)
    )
    ((score,),) = to_tuples(model.score(docs).select("score").distinct())
    assert score in scores


def test_fits_with_only_two_labelled_rows(spark):
    docs = documents(spark, ["", None, "LOUD!"])
    labels = make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    model = ToxicityModel.fit(docs, labels, training=TrainingConfig(trees=2))
    assert all(
        0 <= score <= 1 for (score,) in to_tuples(model.score(docs).select("score"))
    )


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, large_tables, tmp_path
):
    docs, labels = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    true_labels = dict(to_tuples(labels.select("doc_id", "toxic")))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    flipped_label = when(col("doc_id").isin(held_out_ids), 1 - col("toxic"))
    flipped_labels_df = labels.withColumn("toxic", coalesce(flipped_label, "toxic"))
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = to_tuples(queries.toxicity_scores(spark, large_tables))
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        rows
    )
    scores = {doc_id: score for doc_id, is_held_out, score, _ in rows if is_held_out}
    clean_scores, toxic_scores = (
        np.array([scores[n] for n in held_out_ids if true_labels[n] == y])
        for y in (0, 1)
    )
    roc_auc = (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2
    assert roc_auc > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.9 and (clean_scores >= 0.7).mean() < 0.01
