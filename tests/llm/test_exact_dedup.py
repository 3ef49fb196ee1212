"""Tests comparing exact deduplication with a reference implementation that groups by text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest

from recordflow.llm import queries
from recordflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    collapse_whitespace,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    make_df,
    run_sql,
    settings,
    to_tuples,
)

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT.replace(" ", " \n"), LONG_TEXT + "."]
    ),
    *((100 + n, f"text {n % 400}") for n in range(600)),
    *((1000 + n, "a\tthird of  all rows") for n in range(300)),
    *[
        (50, "repeated row"),
        (50, "repeated row"),
        (50, "repeated  row"),
        (50, "same id"),
    ],
    *[(None, "one"), (None, "no id"), (None, "no id"), (-5, "text 7")],
]


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_dedup_results() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=by_id):
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    ]


def test_collapses_consecutive_whitespace_to_single_space(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("a \n\x0b\u00a0", repeat=size)
    ]
    normalized = documents(spark, texts).select("text", collapse_whitespace("text"))
    assert dict(to_tuples(normalized)) == {
        text: normalize_whitespace(text) for text in texts
    }


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_by_content_despite_hash_collisions(spark, hash_bytes):
    with settings(spark, NO_BROADCAST):
        actual = find_exact_duplicates(
            make_df(spark, DOCS_SCHEMA, ROWS), hash_bytes=hash_bytes
        )
        assert to_multiset(actual) == to_multiset(expected_dedup_results())


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    rows = to_tuples(deduplicated.select("doc_id", "text", "kept"))
    assert all(row[:2] in ROWS and row[2] == "extra" for row in rows)
    digests = [
        (row[0], hashlib.sha256(normalize_whitespace(row[1]).encode()).digest())
        for row in rows
    ]
    assert to_multiset(digests) == to_multiset(
        (row[0], row[4]) for row in expected_dedup_results() if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, queries.EXACT_DUPLICATES_SQL)
    actual = queries.exact_duplicates(spark, medium_tables)
    assert actual.columns == expected.schema.names and to_multiset(
        actual
    ) == to_multiset(expected)
