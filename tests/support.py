"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow import filesystem
from recordflow.definitions import load_shared_ctes
from recordflow.sinks.table_group import KEYS_PER_RANGE_SETTING
from recordflow.sources.schemas import TABLE_SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_RANGES = {KEYS_PER_RANGE_SETTING: "20"}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples; ``schema`` is DDL or a ``TABLE_SCHEMAS`` table name."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or a list of rows to plain tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in to_tuples(rows)
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def ask(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs from the SQL definitions in scope."""
    return to_tuples(run_sql(folder, f"{load_shared_ctes()} SELECT * FROM ({query})"))


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def _crash_at_commit(after: bool):
    create_file = filesystem.create_file

    def create_file_or_raise(spark, path: str, text: str) -> None:
        if after or "/_commits/" not in path:
            create_file(spark, path, text)
        if "/_commits/" in path:
            raise RuntimeError("stopped by the test")

    with patch("recordflow.filesystem.create_file", create_file_or_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def crash_before_commit():
    """Inject and expect a failure after the block writes its files but before it commits."""
    return _crash_at_commit(after=False)


def crash_after_commit():
    """Inject and expect a failure after the block commits but before Spark records the commit."""
    return _crash_at_commit(after=True)


@contextmanager
def unreadable_unless(folder: Path, is_needed):
    """Temporarily corrupt non-empty Parquet files in ``folder`` with no ``is_needed`` match."""
    files = [
        file
        for file in folder.rglob("*.parquet")
        if (rows := pq.ParquetFile(file).read().to_pylist())
        and not any(map(is_needed, rows))
    ]
    assert files
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_text("corrupted on purpose, so that opening it fails the test")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def loan(
    loan_id,
    title="Low Tide",
    out="01/01/2025",
    back=None,
    period="2 weeks",
    customer="1",
):
    """Build a raw loan row with valid defaults for unspecified fields."""
    return loan_id, title, out, back, period, customer


def january_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 1, day, hour)
