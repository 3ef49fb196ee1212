"""Tests for language identification on held-out text from synthetic languages and the sample corpus."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from recordflow.llm import queries
from recordflow.llm.language import LanguageFilter
from recordflow.sources.tables import read_table
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import make_df, to_tuples

# Eleven languages that share their vowels: too many to fit in a one-byte bitmask.
CONSONANTS = (
    "bcd",
    "cdf",
    "fgh",
    "hjk",
    "klm",
    "mnp",
    "pqr",
    "rst",
    "tvw",
    "жзл",
    "𐐨𐐩𐐪",
)
SYLLABLES = {
    consonants: " ".join(c + v for c in consonants for v in "aeo")
    for consonants in CONSONANTS
}


@pytest.fixture
def model(spark) -> LanguageFilter:
    rows = [
        (prose(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    rows += [(None, "bcd"), ("", "empty"), ("12 34", "digits"), ("zzz", None)]
    return LanguageFilter.fit(
        with_clashing_columns(make_df(spark, "text string, lang string", rows))
    )


def collect_predictions(spark, model: LanguageFilter, texts) -> list[tuple]:
    predictions = model.predict(with_clashing_columns(documents(spark, texts)))
    return [
        row[1:]
        for row in sorted(to_tuples(predictions.select("doc_id", "lang_pred", "score")))
    ]


def test_identifies_language_of_unseen_text_case_insensitively(spark, model):
    assert sorted(model.languages) == sorted(CONSONANTS)
    texts = [prose(9, 20, syllables) for syllables in SYLLABLES.values()]
    predictions = collect_predictions(spark, model, [*texts, *map(str.upper, texts)])
    assert [language for language, _ in predictions] == [*CONSONANTS, *CONSONANTS]
    assert (
        all(0.9 < score <= 1 for _, score in predictions)
        and predictions[:11] == predictions[11:]
    )


def test_text_without_letters_is_undetermined_and_unknown_script_scores_zero(
    spark, model
):
    *non_alphabetic, unknown = collect_predictions(
        spark, model, [None, "", " \n", "12 + 🦉 = ½?", "猫"]
    )
    assert non_alphabetic == [("und", 0)] * 4 and unknown == (model.languages[0], 0)


def test_scores_long_text_without_truncation(spark, model):
    text = (
        prose(1, 100_000, SYLLABLES["bcd"]) + " " + prose(2, 300_000, SYLLABLES["жзл"])
    )
    predictions = collect_predictions(spark, model, ["ba", text, "two"])
    assert [language for language, _ in predictions] == ["bcd", "жзл", "tvw"]
    assert 0.75 <= predictions[1][1] < 0.8


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark, model):
    cells = model.cells.copy()
    cells[0] |= np.random.default_rng(1).random(cells.shape[1]) < 0.85
    saturated_model = replace(model, cells=cells)
    assert saturated_model.false_positive_rates()[0] == pytest.approx(0.85**3, abs=0.01)
    unknown = prose(1, 3000, " ".join(map(chr, range(0x4E00, 0x4F00))))
    language = model.languages[-1]
    ((predicted, score),) = collect_predictions(
        spark, saturated_model, [unknown + prose(1, 700, SYLLABLES[language])]
    )
    assert predicted == language and score < 0.5


def test_handles_empty_training_and_prediction_input(spark, model):
    untrained_model = LanguageFilter.fit(make_df(spark, "text string, lang string", []))
    assert (
        collect_predictions(spark, untrained_model, ["words", None]) == [("und", 0)] * 2
    )
    assert collect_predictions(spark, model, []) == []


def test_query_accuracy_on_held_out_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    held_out = queries.language_predictions(spark, medium_tables).filter("held_out")
    pairs = to_tuples(held_out.join(docs, "doc_id").select("lang", "lang_pred"))
    assert 200 < len(pairs) < 300 and sum(
        label == pred for label, pred in pairs
    ) >= 0.99 * len(pairs)
