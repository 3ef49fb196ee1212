"""Models outperform their baselines on held-out loans without target leakage."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.matching.queries import customer_match_scoring
from recordflow.matching.scoring import score_cards
from recordflow.models import demand, queries, segments
from recordflow.models.metrics import evaluate_probabilities
from recordflow.models.returns import LoanDurationModel, OverdueRiskModel
from recordflow.plans import keyed
from recordflow.plans.inputs import read_loan_facts
from tests.support import ask, to_multiset, make_df, loan, settings, to_tuples

CUTOFF = date(2024, 7, 1)


def make_loan_facts(spark, rows):
    return keyed.loan_facts(make_df(spark, "loans_raw", rows))


def test_overdue_risk_meets_auc_and_calibration_thresholds(spark, medium_tables):
    scored_df = queries.overdue_risk_model(spark, medium_tables)
    assert to_multiset(scored_df.drop("overdue_probability")) == to_multiset(
        ask(
            medium_tables,
            f"""SELECT book_pk, book_customer_fk, book_checkout_date, returned_overdue FROM loans
                WHERE book_checkout_date >= '{CUTOFF}' AND borrow_duration >= 0
                  AND max_borrow_days NOTNULL""",
        )
    )
    is_overdue, probability = map(np.array, list(zip(*to_tuples(scored_df)))[3:])
    assert ((probability > 0) & (probability < 1)).all()
    assert (probability[is_overdue][:, None] > probability[~is_overdue]).mean() >= 0.72
    assert probability.mean() == pytest.approx(is_overdue.mean(), abs=0.04)


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scored_df = make_df(spark, "late boolean, chance double", rows)
    assert evaluate_probabilities(scored_df, "late", "chance") == pytest.approx(
        (4, 0.5, 0.5, 0.875)
    )
    assert (
        evaluate_probabilities(
            scored_df.filter("late"), "late", "chance"
        ).area_under_roc
        is None
    )
    assert evaluate_probabilities(scored_df.limit(0), "late", "chance") == (
        0,
        None,
        None,
        None,
    )


def test_duration_model_outperforms_median_baseline(spark, medium_tables):
    scored_df = queries.loan_duration_model(spark, medium_tables)
    valid_duration = (
        "CASE WHEN borrow_duration BETWEEN 0 AND 365 THEN borrow_duration END"
    )
    assert to_multiset(scored_df.drop("predicted_days")) == to_multiset(
        ask(
            medium_tables,
            f"""SELECT book_pk, book_customer_fk, book_checkout_date, {valid_duration} FROM loans
                WHERE book_checkout_date >= '{CUTOFF}'""",
        )
    )
    ((median,),) = ask(
        medium_tables,
        f"SELECT median({valid_duration}) FROM loans WHERE book_returned_date < '{CUTOFF}'",
    )
    actual, predicted = np.array(
        [row[3:] for row in to_tuples(scored_df)], dtype=float
    ).T
    assert ((predicted >= 0) & (predicted <= 365)).all()
    assert np.nanmean(abs(actual - predicted)) <= 0.8 * np.nanmean(abs(actual - median))


@pytest.mark.parametrize("model_class", [OverdueRiskModel, LoanDurationModel])
def test_saved_model_matches_backtest_without_holdout_outcomes(
    spark, small_tables, tmp_path, model_class
):
    loans_df = read_loan_facts(spark, small_tables)
    scored_df, metrics = model_class(spark, f"{tmp_path}/all").backtest(
        loans_df, CUTOFF
    )
    assert metrics["held_out_loans"] > 100

    is_holdout = col("book_checkout_date") >= CUTOFF
    model_class(spark, f"{tmp_path}/earlier").train(
        loans_df.filter(~is_holdout), CUTOFF
    )
    holdout_df = loans_df.filter(is_holdout).drop(
        "book_returned_date", "borrow_duration", "still_out"
    )
    rescored_df = model_class(spark, f"{tmp_path}/earlier").score(
        holdout_df.drop("returned_overdue")
    )
    output_columns = ["book_pk", F.round(model_class.prediction, 5)]
    assert to_multiset(scored_df.select(*output_columns)) <= to_multiset(
        rescored_df.select(*output_columns)
    )


def test_constant_loan_period_does_not_cause_target_leakage(
    spark, medium_tables, tmp_path
):
    loans_df = read_loan_facts(spark, medium_tables).filter(
        "maximum_days_to_borrow = '2 weeks'"
    )
    _, metrics = OverdueRiskModel(spark, str(tmp_path)).backtest(loans_df, CUTOFF)
    assert metrics["area_under_roc"] >= 0.7
    assert metrics["mean_probability"] == pytest.approx(
        metrics["overdue_share"], abs=0.04
    )


@pytest.mark.parametrize("model_class", [OverdueRiskModel, LoanDurationModel])
@pytest.mark.parametrize(
    "history", [[], [loan("1", out="01/01/2024", back="05/01/2024")]]
)
def test_models_predict_with_little_or_no_training_data(
    spark, tmp_path, model_class, history
):
    unseen_loan = loan(
        "2", title=None, back="02/01/2025", period="-1 week", customer=None
    )
    loans_df = make_loan_facts(spark, [*history, unseen_loan])
    scored_df, _ = model_class(spark, str(tmp_path)).backtest(loans_df, CUTOFF)
    assert 0 <= scored_df.first()[model_class.prediction] <= 1


def make_history_df(spark, histories: list[list[str]]):
    rows = [
        (customer_id, title, date(2000, 1, 1) + timedelta(day_offset))
        for customer_id, titles in enumerate(histories)
        for day_offset, title in enumerate(titles)
    ]
    return make_df(
        spark, "book_customer_fk bigint, title string, first_checkout date", rows
    )


def test_segments_have_low_within_cluster_variance(spark, medium_tables):
    borrowers_df = queries.borrower_segments(spark, medium_tables)
    assert to_multiset(borrowers_df.drop("segment")) == to_multiset(
        ask(
            medium_tables,
            """SELECT book_customer_fk, count(*), avg(returned_overdue::INT),
                      DATE '2024-12-31' - max(book_checkout_date)
               FROM loans WHERE book_customer_fk NOTNULL AND book_checkout_date <= '2024-12-31'
               GROUP BY book_customer_fk""",
        )
    )
    _, loan_count, overdue_rate, recency_days, segment = np.array(
        to_tuples(borrowers_df)
    ).T
    features = np.column_stack(
        [np.log(loan_count), overdue_rate, np.log1p(recency_days)]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[segment == segment_id].mean(0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segment).mean() >= 0.99
    assert (
        distances[np.arange(len(features)), segment.astype(int)].sum()
        <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize("borrowers", [0, 1, 3])
def test_borrowers_with_identical_features_share_a_segment(spark, borrowers):
    loans_df = make_loan_facts(
        spark, [loan("1", customer=str(n)) for n in range(borrowers)]
    )
    rows = to_tuples(segments.borrower_segments(loans_df, date(2025, 1, 1)))
    assert len(rows) == borrowers and len({row[-1] for row in rows}) <= 1


def test_forecast_outperforms_previous_quarter_baseline_without_leakage(
    spark, medium_tables
):
    forecast_df = queries.title_demand_forecast(spark, medium_tables)
    assert to_multiset(forecast_df.drop("forecast_loans")) == to_multiset(
        ask(
            medium_tables,
            """SELECT title, count(*) FILTER (checkout_month BETWEEN '2024-07' AND '2024-09'),
                      count(*) FILTER (checkout_month BETWEEN '2024-10' AND '2024-12')
               FROM loans WHERE title NOTNULL
               GROUP BY title HAVING min(book_checkout_date) < '2024-10-01'""",
        )
    )
    baseline, actual, predicted = np.array(
        [row[1:] for row in to_tuples(forecast_df)]
    ).T
    assert predicted.min() >= 0
    assert abs(actual - predicted).sum() <= 0.85 * abs(actual - baseline).sum()

    history_df = read_loan_facts(spark, medium_tables).filter(
        "book_checkout_date < '2024-10-01'"
    )
    history_forecast_df = demand.title_demand_forecast(history_df, date(2024, 10, 1))
    assert to_multiset(history_forecast_df.drop("actual_loans")) == to_multiset(
        forecast_df.drop("actual_loans")
    )


def test_duplicate_cards_score_higher_than_coincidental_name_matches(spark):
    # Synthetic names: sixteen common ones, and three rare ones that occur twice.
    first_names = ("Ann", "Boris", "Cy", "Dee")
    surnames = ("Lee", "Roy", "Fox", "Wu")
    common_names = [f"{first} {last}" for first in first_names for last in surnames]
    duplicate_pairs = [
        ("Quillon Vashti", "VASHTI, Quillon"),
        ("Orlaith Brunhov", 'Órlaith "Orla" Brunhøv'),
        ("Tamsin Pellgrave", "Amsin Pellgrave"),
    ]
    names = [name for pair in duplicate_pairs for name in pair] + common_names * 10
    cards_df = make_df(
        spark, "customer_pk bigint, customer_name string", enumerate(names)
    )
    history = [
        loan("1", f"V{n}", back="09/01/2025", customer=str(n)) for n in range(99)
    ]
    loans_df = make_loan_facts(spark, history)
    scores = scores_by_pair(cards_df, loans_df)
    assert all(scores.pop((card_id, card_id ^ 1)) > 0.9 for card_id in range(6))
    assert len(scores) == 16 * 10 and max(scores.values()) < 0.1


def scores_by_pair(
    cards_df, loans_df, score_column="match_probability"
) -> dict[tuple[int, int], float]:
    scored_df = score_cards(cards_df, loans_df).select(
        "customer_pk", "likeliest_pk", score_column
    )
    return {row[:2]: row[2] for row in to_tuples(scored_df)}


def test_each_card_is_compared_with_all_exact_and_single_edit_name_matches(spark):
    # Synthetic names.
    name_counts = {
        "dan smith": 1,
        "ian smith": 1,
        "jan smith": 2,
        "eight times": 8,
        "nine times": 9,
    }
    names = [name for name, count in name_counts.items() for _ in range(count)]
    cards_df = make_df(
        spark, "customer_pk bigint, customer_name string", enumerate(names)
    )
    history = [
        loan("1", f"Volume {min(card_id, 19)}", customer=str(card_id))
        for card_id in range(21)
    ]
    history += [loan("1", f"Other {n}", customer="99") for n in range(500)]
    scored_rows = to_tuples(score_cards(cards_df, make_loan_facts(spark, history)))
    assert to_multiset((row[0], row[2], row[4]) for row in scored_rows) == to_multiset(
        (card_id, candidate, count - (candidate == name))
        for card_id, name in enumerate(names)
        for candidate, count in name_counts.items()
        if candidate[1:] == name[1:] and count - (candidate == name)
    )
    assert {(row[0], row[5]) for row in scored_rows if row[6] != "by_chance"} == {
        (19, 20),
        (20, 19),
    }


def test_match_probability_is_high_for_rare_names_and_low_for_placeholders(spark):
    # Synthetic names.
    names = ["Quillon Vashti"] * 3 + ["Unnamed Visitor"] * 60
    names += [f"Single {n}{n}{n}" for n in range(500)]
    cards_df = make_df(
        spark, "customer_pk bigint, customer_name string", enumerate(names)
    )
    scores = scores_by_pair(
        cards_df, make_loan_facts(spark, []), "any_match_probability"
    )
    assert all(scores.pop(pair) > 0.9 for pair in [(0, 1), (1, 0), (2, 0)])
    assert len(scores) == 60 and max(scores.values()) < 0.01


def test_scores_do_not_depend_on_shuffle_partition_count(spark, medium_tables):
    expected = to_multiset(customer_match_scoring(spark, medium_tables))
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert to_multiset(customer_match_scoring(spark, medium_tables)) == expected


def test_high_scores_have_higher_identity_confirmation_rate(spark, large_tables):
    checks_sql = "SELECT TRY_CAST(customer_id AS BIGINT), min(document_no) FROM card_checks GROUP BY 1"
    document_by_card = {
        card_id: document
        for card_id, document in ask(large_tables, checks_sql)
        if document
    }
    scored_rows = to_tuples(customer_match_scoring(spark, large_tables))
    labelled_rows = [
        row
        for row in scored_rows
        if row[0] in document_by_card and row[5] in document_by_card
    ]
    is_confirmed = np.array(
        [document_by_card[row[0]] == document_by_card[row[5]] for row in labelled_rows]
    )
    is_likely = np.array([row[-1] > 0.5 for row in labelled_rows])
    assert is_confirmed[is_likely].mean() > 2 * is_confirmed[~is_likely].mean()


def test_card_name_pairs_are_unique_with_valid_probabilities(spark, awkward_tables):
    scored_rows = to_tuples(customer_match_scoring(spark, awkward_tables))
    assert len({(row[0], row[2]) for row in scored_rows}) == len(scored_rows) > 0
    assert all(
        row[5] not in (row[0], None) and 0 <= row[-1] <= 1 for row in scored_rows
    )
