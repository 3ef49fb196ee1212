"""Test the curated table, star schema and control totals against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from recordflow.errors import PublishError
from recordflow.jobs import curated, star
from recordflow.plans import keyed
from recordflow.sinks.warehouse import Warehouse
from tests.support import to_multiset, make_df, loan, to_tuples


def test_curation_accounts_for_every_row_and_is_idempotent(spark):
    rows = [
        loan("1", "Salt Roads", "6/5/2024"),
        loan("1", "Salt Roads", "6/5/2024", "25/5/2024"),
        loan("2", "Salt Rods", "5/6/2024", "25/5/2024"),
        loan("3", "SALT ROADS", "20/5/2024", "19/5/2024"),
        *(loan(loan_id, None, "6/5/2024") for loan_id in "45"),
    ]
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        curated.curate_loans(
            keyed.typed_loans(make_df(spark, "loans_raw", rows)), warehouse
        )
    assert sorted(to_tuples(warehouse.load(curated.CURATED_TABLE))) == [
        (1, "salt roads", date(2024, 5, 6), date(2024, 5, 25), 1, None, True, 3),
        (3, "salt roads", date(2024, 5, 20), date(2024, 5, 19), 1, "none", False, 1),
        *(
            (loan_id, None, date(2024, 5, 6), None, 1, None, False, 1)
            for loan_id in (4, 5)
        ),
    ]
    assert sorted(to_tuples(warehouse.load(curated.AUDIT_TABLE))) == [
        (1, "deduplicate_ids", 6, 1, 0),
        (2, "repair_dates", 5, 0, 1),
        (3, "unify_titles", 5, 0, 1),
        (4, "merge_double_entries", 5, 1, 0),
    ]
    original_rows = sorted(to_tuples(warehouse.load(curated.ORIGINALS_TABLE)))
    assert [row[2:6] for row in original_rows] == [
        ("removed", 1, "Salt Roads", date(2024, 5, 6)),
        *(
            (action, 2, "Salt Rods", date(2024, 6, 5))
            for action in ("changed", "changed", "removed")
        ),
    ]


def test_star_schema_preserves_fact_rows_and_detects_invalid_dimension_keys(spark):
    rows = [loan("1", "b", "28/2/2024", "1/3/2024", customer="7")] * 2
    rows += [loan("2", "A ", None, customer="-3"), loan("3", None, None, customer=None)]
    customers_df = make_df(
        spark, "customers_raw", [("7", "Bo"), ("7", "Ann"), ("9", "Cy")]
    )
    warehouse = Warehouse.scratch(spark)
    star.save_star_schema(
        keyed.loan_facts(make_df(spark, "loans_raw", rows)),
        keyed.typed_customers(customers_df),
        warehouse,
    )
    assert to_multiset(star.read_denormalised_facts(warehouse)) == to_multiset(
        [
            *[(1, 2, 2, 20240228, 20240301, 2, False, False, "b", 7, "Ann")] * 2,
            (2, 1, 1, 0, 0, None, False, False, "a", -3, "Unknown Customer"),
            (3, 0, 0, 0, 0, None, False, False, None, None, "Unknown Customer"),
        ]
    )
    assert (3, 9, "Cy") in to_tuples(warehouse.load(star.CUSTOMERS))
    date_keys = sorted(row[0] for row in to_tuples(warehouse.load(star.CALENDAR)))
    assert date_keys == [0, 20240228, 20240229, 20240301]

    duplicate_key_df = make_df(spark, "title_key bigint, title string", [(2, "c")])
    warehouse.save(star.TITLES, duplicate_key_df, "append")
    with pytest.raises(PublishError, match="title_key 2 has 2 rows"):
        star.validate_star_schema(warehouse)
    warehouse.save(star.TITLES, warehouse.load(star.TITLES).filter("title_key < 2"))
    with pytest.raises(PublishError, match="title_key 2 has 0 rows"):
        star.validate_star_schema(warehouse)
