"""Tests that estimates and samples stay within their stated error bounds."""

from __future__ import annotations

import pytest

from recordflow.estimates import queries
from recordflow.plans.keyed import TYPED_FIELDS
from recordflow.quality.queries import review_sample
from tests.support import ask, to_multiset, to_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_borrowers_and_titles(spark, folder):
    exact_rows = ask(
        folder,
        """SELECT label, count(*), count(DISTINCT book_customer_fk), count(DISTINCT title)
           FROM (SELECT *, unnest([checkout_month, checkout_month[:4], 'all']) AS label
                 FROM loans WHERE book_checkout_date NOTNULL)
           GROUP BY label""",
    )
    estimated_rows = to_tuples(queries.approx_distinct_borrowers(spark, folder))
    for estimate, exact in zip(sorted(estimated_rows), sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_duration_quantiles(spark, folder):
    completed_sql = "FROM loans WHERE title NOTNULL AND borrow_duration >= 0"
    durations_by_title = dict(
        ask(
            folder,
            f"SELECT title, list(borrow_duration) {completed_sql} GROUP BY title",
        )
    )
    estimated_rows = to_tuples(queries.approx_duration_quantiles(spark, folder))
    assert len(estimated_rows) == len(durations_by_title)
    for title, count, *quantiles in estimated_rows:
        durations = durations_by_title[title]
        assert count == len(durations)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in durations
            assert (
                sum(duration < value for duration in durations)
                <= (probability + 0.005) * count
            )
            assert (
                sum(duration <= value for duration in durations)
                >= (probability - 0.005) * count
            )


def test_heavy_hitters(spark, folder):
    loans = ask(
        folder, "SELECT book_pk::VARCHAR, book_customer_fk::VARCHAR, title FROM loans"
    )
    fields = ["id", "customer_id", "title"]
    exact_counts = to_multiset(
        pair for row in loans for pair in zip(fields, row) if pair[1]
    )
    estimates = {
        row[:2]: row[2] for row in to_tuples(queries.approx_heavy_keys(spark, folder))
    }
    threshold = max(len(loans) / 2000, 10)
    assert {
        key for key, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= threshold / 2
        assert abs(estimate - exact_counts[key]) <= len(loans) / 4000


def test_unknown_customer_screen(spark, folder):
    unknown_customers = ask(
        folder,
        """SELECT book_customer_fk, count(*) FROM delivered_loans
           WHERE book_customer_fk NOT IN (SELECT customer_pk FROM customers) GROUP BY ALL""",
    )
    detected = to_multiset(queries.approx_unknown_customer_screen(spark, folder))
    assert detected <= to_multiset(unknown_customers)
    assert len(detected) >= 0.98 * len(unknown_customers) > 0


def test_stratified_review_sample(spark, folder):
    loans = ask(
        folder,
        f"""SELECT CASE WHEN borrow_duration IS NULL THEN 'undated'
                        WHEN borrow_duration < 0 THEN 'reversed'
                        WHEN returned_overdue THEN 'overdue' ELSE 'on_time' END,
                   {", ".join(TYPED_FIELDS)} FROM loans""",
    )
    sample = to_tuples(review_sample(spark, folder))
    assert to_multiset((row[0], *row[3:]) for row in sample) <= to_multiset(loans)
    for stratum in {row[0] for row in loans}:
        ids = [row[1] for row in loans if row[0] == stratum]
        sampled_rows = [row for row in sample if row[0] == stratum]
        ranks = range(1, min(100, len(ids)) + 1)
        assert sorted(row[1:3] for row in sampled_rows) == [
            (rank, len(ids)) for rank in ranks
        ]
        for cutoff in {row[3] for row in sampled_rows}:
            sample_cdf = sum(row[3] <= cutoff for row in sampled_rows) / len(
                sampled_rows
            )
            assert sample_cdf == pytest.approx(
                sum(id_ <= cutoff for id_ in ids) / len(ids), abs=0.2
            )
