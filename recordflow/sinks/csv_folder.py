"""CSV exports with header rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow import filesystem
from recordflow.sinks.base import Sink, write_and_count
from recordflow.sources.csv import CSV_DIALECT
from recordflow.workspace import new_scratch_folder


class CsvSink(Sink):
    """Writes each export to ``<location>/<name>`` in parallel, as part files with headers.

    Dates use ISO format, nulls are empty fields, quotes are escaped by doubling and whitespace is
    preserved. Sort order is preserved when the part files are read in filename order.
    """

    kind = "csv"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.location = location.rstrip("/")
        self._saved_schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> CsvSink:
        """Create an empty CSV sink in the shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "exports"))

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[^\W_][\w .-]*", name):
            raise ValueError(f"{name!r} is not a usable export name")
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an export with ``schema``, falling back to the cached write schema, then strings."""
        return self.spark.read.csv(
            self.path(name),
            schema=schema or self._saved_schemas.get(name),
            multiLine=True,
            mode="FAILFAST",
            **CSV_DIALECT,
        )

    def _write(self, name: str, df: DataFrame, spark_mode: str) -> int:
        path = self.path(name)
        row_count = write_and_count(
            df, lambda writer: writer.csv(path, spark_mode, **CSV_DIALECT)
        )
        if spark_mode != "append":
            self._saved_schemas[name] = df.schema
        return row_count
