"""Test writing tables to sinks and reading them back."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from recordflow.errors import (
    PublishError,
    SourceError,
    TableExistsError,
)
from recordflow.sinks.csv_folder import CsvSink
from recordflow.sinks.publishing import Publication, select_sinks
from recordflow.sinks.table_group import TableGroup
from recordflow.sinks.warehouse import Warehouse
from recordflow.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import to_multiset, make_df, settings, crash_before_commit, to_tuples

SCHEMA = "id bigint, `Name (full)` string, day date, late boolean"
ROWS = [
    (1, ' Maps, "Old" \\ and\nNew ', date(2024, 2, 29), True),
    (-(2**63), "ü🦉" * 20_000, date.min, False),
    (None, None, None, None),
]


def test_csv_round_trip_preserves_special_characters(spark):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('a ,"\\\r\n#', repeat=length)
    ]
    rows = list(zip(texts, reversed(texts)))
    sink = CsvSink.scratch(spark)
    sink.save("texts", make_df(spark, "first string, last string", rows))
    assert to_multiset(sink.load("texts")) == to_multiset(rows)


def test_csv_output_format(spark, tmp_path):
    CsvSink(spark, str(tmp_path)).save(
        "t", make_df(spark, SCHEMA, ROWS[::2]).coalesce(1)
    )
    (part_file,) = (tmp_path / "t").glob("*.csv")
    assert part_file.read_text() == (
        'id,Name (full),day,late\n1," Maps, ""Old"" \\ and\nNew ",2024-02-29,true\n,,,\n'
    )


@pytest.mark.parametrize("kind", [Warehouse, CsvSink])
@pytest.mark.parametrize("name", ["", "..", "../other", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, kind, name):
    with pytest.raises(ValueError, match="not a usable"):
        kind(spark, str(tmp_path)).save(name, spark.range(1))


def test_warehouse_discovers_existing_tables_under_new_catalog(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "first_catalog").save("t", spark.range(2))
    reopened_warehouse = Warehouse(spark, str(tmp_path), "second_catalog")
    with pytest.raises(TableExistsError):
        reopened_warehouse.save("t", spark.range(1), "fail")
    reopened_warehouse.save("t", spark.range(1), "append")
    assert spark.sql("SELECT * FROM second_catalog.t").count() == 3


def test_fail_and_append_modes_preserve_partitioned_table(spark, tmp_path):
    df = spark.range(100).withColumn("shelf", (col("id") % 4).cast("int"))
    df.write.partitionBy("shelf").parquet(str(tmp_path / "t"))
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(TableExistsError):
        warehouse.save("t", df.limit(3), "fail")
    warehouse.save("t", df.limit(3), "append")
    assert (
        warehouse.load("t").count()
        == spark.read.parquet(str(tmp_path / "t")).count()
        == 103
    )


def test_fail_and_append_modes_preserve_table_at_external_location(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    spark.range(100).write.saveAsTable(
        warehouse.table_name("t"), path=str(tmp_path / "elsewhere")
    )
    with pytest.raises(TableExistsError):
        warehouse.save("t", spark.range(3), "fail")
    warehouse.save("t", spark.range(3), "append")
    assert warehouse.load("t").count() == 103


def test_publication_continues_after_failed_write(spark):
    publication = Publication()
    warehouse = Warehouse.scratch(spark)
    failing_df = spark.range(1).filter(raise_error("no rows today").isNull())
    publication.write("first", failing_df, [warehouse])
    publication.write("second", spark.range(2), [warehouse, CsvSink.scratch(spark)])
    assert [outcome.row_count for outcome in publication.outcomes] == [None, 2, 2]
    with pytest.raises(PublishError, match="first to sql"):
        publication.raise_for_failures()


def test_select_sinks_defaults_to_both():
    assert select_sinks("table", "export") == ["table", "export"]
    assert select_sinks(None, "export", only="csv") == ["export"]
    with pytest.raises(ValueError, match="no target was given for sql"):
        select_sinks(None, "export")


@pytest.mark.parametrize("keys_per_range", [1, 3, 1000])
def test_table_group_upserts_and_deletes_by_key(spark, tmp_path, keys_per_range):
    def make_keyed_df(*rows):
        return make_df(spark, "key bigint, value string", rows)

    def apply_changes(upserts_df, deletes_df=None):
        tables.replace_keys("t", upserts_df, "key", deletes_df, keys_per_range)

    tables = TableGroup(spark, str(tmp_path))
    with tables.commit():
        apply_changes(make_keyed_df())
        apply_changes(
            make_keyed_df(
                (1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (-(2**63), "least")
            )
        )
    first_snapshot_df = tables.read("t")
    with tables.commit():
        apply_changes(make_keyed_df((3, "e"), (4, "f"), (5, "g")))
    with crash_before_commit(), tables.commit():
        apply_changes(make_keyed_df((1, "lost")))
        tables.append("log", make_keyed_df((1, "lost")))
        tables.set_note("runs", 4)
    with tables.commit():
        apply_changes(
            make_keyed_df((4, "h"), (4, "i")),
            deletes_df=make_keyed_df((2, ""), (4, ""), (5, "")),
        )
        tables.set_note("runs", 3)

    reader = TableGroup(spark, str(tmp_path))
    expected = [(1, "a"), (1, "a"), (3, "e"), (4, "h"), (4, "i"), (-(2**63), "least")]
    assert (
        to_multiset(reader.read("t")) == to_multiset(expected)
        and reader.note("runs") == 3
    )
    assert to_multiset(
        reader.read("t", make_keyed_df((1, ""), (1, ""), (2, "")))
    ) == to_multiset(expected[:2])
    assert to_multiset(reader.read_between("t", 2, 4)) == to_multiset(expected[2:5])
    with pytest.raises(SourceError):
        reader.read("log")
    assert first_snapshot_df.count() == 6


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_appends_ignore_uncommitted_data_and_keep_commit_file_size_constant(
    spark, tmp_path, partition_by
):
    tables = TableGroup(spark, str(tmp_path))

    def append(run: int) -> None:
        with tables.commit():
            tables.append(
                "t", make_df(spark, "day int, run int", [(run % 2, run)]), partition_by
            )

    with crash_before_commit():
        append(-1)
    for run in range(6):
        append(run)
    assert sorted(to_tuples(tables.read("t"))) == sorted(
        (run % 2, run) for run in range(6)
    )
    assert len({file.stat().st_size for file in tmp_path.glob("_commits/*.json")}) == 1


def test_uncommitted_writes_are_not_visible_to_other_threads(spark, tmp_path):
    tables = TableGroup(spark, str(tmp_path))
    with ThreadPoolExecutor(1) as reader_pool:
        with tables.commit():
            tables.append("t", spark.range(1))
            assert (
                tables.names() == ["t"]
                and reader_pool.submit(tables.names).result() == []
            )
        assert reader_pool.submit(tables.names).result() == ["t"]


def test_new_reader_loads_latest_commit(spark, tmp_path):
    writer = TableGroup(spark, str(tmp_path))
    for run in range(20):
        with writer.commit():
            writer.set_note("run", run)
        assert TableGroup(spark, str(tmp_path)).note("run") == run


def test_table_group_rejects_conflicting_concurrent_commit(spark, tmp_path):
    slow_writer = TableGroup(spark, str(tmp_path))
    fast_writer = TableGroup(spark, str(tmp_path))
    with pytest.raises(PublishError, match="another job"), slow_writer.commit():
        slow_writer.append("t", spark.range(1))
        with fast_writer.commit():
            fast_writer.append("t", spark.range(2))
    assert fast_writer.read("t").count() == 2


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def materialize_to_file(df) -> Path:
        return Path(urlparse(materialize(df, "test").inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        inner_file = materialize_to_file(spark.range(1))
        assert inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_file.exists() and not inner_file.exists()
