"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from recordflow.llm import queries
from recordflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import NO_BROADCAST, to_multiset, make_df, settings, to_tuples

SCHEMA = "doc_id bigint, source string"
MIXTURE = {"web": 1500, "books": 700, None: 211, "code": 90, "rare": 3}
ROWS = list(enumerate(source for source, size in MIXTURE.items() for _ in range(size)))


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(min(num_shards, len(assignments))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(len(slots) - len(assignments) / num_shards) < 1
        for slots in slots_by_shard.values()
    )


def test_shards_preserve_source_distribution(spark):
    rows = to_tuples(assign_shards(make_df(spark, SCHEMA, ROWS), 7))
    assert to_multiset(row[:2] for row in rows) == to_multiset(ROWS)
    assert_balanced_and_contiguous([row[2:] for row in rows], 7)
    counts = Counter((source, shard) for _, source, shard, _ in rows)
    for source, size in MIXTURE.items():
        assert all(abs(counts[source, shard] - size / 7) < 2 for shard in range(7))
    first_shard_ids = [
        doc_id for doc_id, source, shard, _ in rows if (source, shard) == ("web", 0)
    ]
    assert min(first_shard_ids) < 100 and max(first_shard_ids) > 1400


def test_assignment_depends_on_seed_but_not_input_order_or_partitioning(spark):
    baseline = to_multiset(assign_shards(make_df(spark, SCHEMA, ROWS), 7))
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            to_multiset(
                assign_shards(make_df(spark, SCHEMA, ROWS[::-1]).repartition(9), 7)
            )
            == baseline
        )
    assert (
        to_multiset(assign_shards(make_df(spark, SCHEMA, ROWS), 7, seed=1)) != baseline
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")] * 3, [(None, None), (None, "a"), (1, "a")] * 9]
)
def test_handles_small_inputs_duplicates_and_nulls(spark, rows):
    sharded_df = assign_shards(with_clashing_columns(make_df(spark, SCHEMA, rows)), 5)
    actual = to_tuples(
        sharded_df.select("doc_id", "source", "position", "shard", "slot")
    )
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*row, "extra") for row in rows
    )
    assert_balanced_and_contiguous([row[3:] for row in actual], 5)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_df(spark, SCHEMA, ROWS), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(ROWS) // 2))


def test_query_computes_size_and_checksum_from_full_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT] * 5
    rows = [(doc_id, "web", text) for doc_id, text in enumerate(texts)]
    make_df(spark, f"{SCHEMA}, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(to_tuples(queries.shard_assignment(spark, str(tmp_path))))
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in actual] == [
        (len(b) + 16, zlib.crc32(b), "rows") for b in encoded
    ]
    assert_balanced_and_contiguous([row[4:6] for row in actual], queries.SHARDS)
