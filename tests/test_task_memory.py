"""Data quality checks on a full extract keep per-task memory usage bounded."""

from __future__ import annotations

import re
from datetime import date

import pytest

from recordflow.operators import profiling
from recordflow.operators.sizing import estimate_task_count
from recordflow.quality import queries, reconciliation
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    make_df,
    physical_plan,
    settings,
    to_tuples,
)


def test_audit_task_count_scales_with_table_size(spark, monkeypatch):
    def build_audit(row_count: int):
        tables = {
            "orders": spark.range(row_count // 4).selectExpr(
                "id o_orderkey", "1 o_orderdate"
            ),
            "lineitem": spark.range(row_count).selectExpr(
                "id DIV 4 l_orderkey", "id % 2 l_linenumber", "id % 4 l_shipdate"
            ),
        }
        monkeypatch.setattr(
            queries, "read_table", lambda _spark, _folder, name: tables[name]
        )
        return queries.audit_other_extract(spark, ""), estimate_task_count(
            tables["lineitem"]
        )

    with settings(spark, NO_BROADCAST):
        (small_df, small_task_count), (large_df, large_task_count) = build_audit(
            400
        ), build_audit(8_000_000)
        assert [row[-1] for row in sorted(to_tuples(small_df))] == [400, 0, 200, 100]
        partition_counts = re.findall(
            r"hashpartitioning\(.*?, (\d+)\)", physical_plan(large_df)
        )
    assert (
        large_task_count > small_task_count
        and partition_counts == [str(large_task_count)] * 2
    )


@pytest.mark.parametrize("shapes_held", [2, 1000])
def test_value_patterns_are_aggregated_before_sorting(spark, monkeypatch, shapes_held):
    monkeypatch.setattr(profiling, "materialize", lambda df, _label: df)
    monkeypatch.setattr(profiling, "_SHAPES_HELD", shapes_held)
    values = ["71", "é🦉b", None, "09", "é🦉Z", "NaN", "3\0", "70", "1\0", "09"] * 5
    df = make_df(spark, "id string", [(value,) for value in values])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        profile_df = profiling.profile_value_patterns(df, ["id"])
        assert (
            re.findall("Sort |MapInArrow", physical_plan(profile_df))[-1]
            == "MapInArrow"
        )
        assert to_multiset(profile_df) == to_multiset(
            [
                ("id", "99", 20, 0.5, "09"),
                ("id", "é🦉a", 10, 0.25, "é🦉Z"),
                ("id", "9\0", 10, 0.25, "1\0"),
            ]
        )


def test_finds_orphan_customer_ids_without_join_or_sort(spark):
    first_date = date(2024, 1, 1)
    last_date = date(2024, 6, 1)
    loan_rows = [
        (1, first_date),
        (2, last_date),
        (2, first_date),
        (2, None),
        (3, None),
        (None, last_date),
    ]
    orphans_df = reconciliation.find_orphan_customer_ids(
        make_df(spark, "book_customer_fk bigint, book_checkout_date date", loan_rows),
        make_df(spark, "customer_pk bigint", [(1,), (1,), (4,), (None,)]),
        make_df(spark, "customer_pk bigint", [(1,), (2,), (2,), (5,), (None,)]),
    )
    assert not re.search("Join|Sort", physical_plan(orphans_df))
    assert to_multiset(orphans_df) == to_multiset(
        [(2, 3, first_date, last_date, True), (3, 1, None, None, False)]
    )
