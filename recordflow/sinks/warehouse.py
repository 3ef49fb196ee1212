"""Parquet tables registered in the Spark catalog."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from recordflow import filesystem
from recordflow.errors import TableExistsError
from recordflow.sinks.base import Sink, write_and_count
from recordflow.workspace import new_scratch_folder

REPLACED_FOLDER = "_replaced"


class Warehouse(Sink):
    """Writes tables to one catalog database, each stored in ``<location>/<name>``.

    The tables are external, so later sessions can find them even without a persistent catalog.
    A new table is fully staged before it is swapped in, so a failed write changes nothing. The
    files of a replaced table stay in ``<location>/_replaced`` for your retention policy to remove.
    """

    kind = "sql"

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        super().__init__(spark)
        self.location = filesystem.qualify_path(spark, location)
        location_hash = uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex
        self.database = database or f"recordflow_{location_hash}"
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{escaped_location}'"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def table_name(self, name: str) -> str:
        """Return the qualified catalog name, replacing hyphens in ``name`` with underscores."""
        return f"`{self.database}`.`{self._identifier(name)}`"

    def exists(self, name: str) -> bool:
        """Return whether the table is in the catalog or its folder has data files at any depth."""
        in_catalog = self.spark.catalog.tableExists(self.table_name(name))
        return in_catalog or filesystem.has_data_files(self.spark, self._path(name))

    def load(self, name: str) -> DataFrame:
        table = self.table_name(name)
        path = self._path(name)
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(table, path, "parquet")
            if any(
                "=" in entry for entry in filesystem.list_child_names(self.spark, path)
            ):
                self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def _write(self, name: str, df: DataFrame, spark_mode: str) -> int:
        table = self.table_name(name)
        path = self._path(name)
        if spark_mode == "append" and self.exists(name):
            return write_and_count(df, lambda writer: writer.insertInto(table))

        version = f"{self._identifier(name)}-{uuid.uuid4().hex}"
        staging_path = f"{self.location}/_drafts/{version}"
        row_count = write_and_count(df, lambda writer: writer.parquet(staging_path))
        if spark_mode != "overwrite" and self.exists(name):
            raise TableExistsError(f"table {name} was created by another job meanwhile")
        if filesystem.exists(self.spark, path):
            filesystem.move(
                self.spark, path, f"{self.location}/{REPLACED_FOLDER}/{version}"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        filesystem.move(self.spark, staging_path, path)
        self.spark.catalog.createTable(table, path, "parquet", df.schema)
        return row_count

    def _path(self, name: str) -> str:
        return f"{self.location}/{self._identifier(name)}"

    @staticmethod
    def _identifier(name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
            raise ValueError(f"{name!r} is not a usable table name")
        return name.replace("-", "_").lower()
