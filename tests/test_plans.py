"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from recordflow.files import queries as files
from recordflow.plans import queries as stages
from recordflow.quality import queries as quality
from recordflow.reports import queries as reports
from tests.support import NO_BROADCAST, physical_plan, settings


@pytest.fixture
def plan_of(spark, small_tables):
    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query: physical_plan(query(spark, small_tables))


@pytest.mark.parametrize(
    "query",
    [
        stages.enriched_loans,
        quality.drop_incomplete_rows,
        quality.date_error_repairs,
        files.csv_scan,
        files.header_drift,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.cohort_retention, "id,book_checkout,customer_id"),
        (
            reports.duration_percentiles,
            "id,book_checkout,book_returned,days_allowed_to_borrow",
        ),
        (reports.peak_loans_per_customer, "id,book_checkout,book_returned,customer_id"),
        (quality.period_to_days, "days_allowed_to_borrow"),
    ],
)
def test_reports_use_single_scan_with_column_pruning(plan_of, query, columns):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert [schema.replace(":string", "") for schema in read_schemas] == [columns]


@pytest.mark.parametrize(
    "query",
    [
        stages.enriched_loans,
        reports.daily_loans_out,
        reports.duration_percentiles,
        reports.monthly_circulation,
        reports.peak_loans_per_customer,
        quality.date_error_repairs,
    ],
)
def test_filters_do_not_reparse_dates(plan_of, query):
    assert plan_of(query).count("$3-$2-$1") == 2


def test_customer_summary_aggregates_loans_before_join(plan_of):
    plan = plan_of(stages.loans_per_customer)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
