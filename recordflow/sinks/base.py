"""Base class and shared helpers for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from recordflow.errors import ColumnError, TableExistsError
from recordflow.functions.columns import column

SaveMode = Literal["replace", "append", "fail"]

_SPARK_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` to files with ``write_fn`` and return the row count without a second scan."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


class Sink(ABC):
    """Base class for storage backends that hold named tables. ``kind`` is ``sql`` or ``csv``."""

    kind: str

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def load(self, name: str) -> DataFrame:
        """Load a stored table as a DataFrame."""

    @abstractmethod
    def _write(self, name: str, df: DataFrame, spark_mode: str) -> int:
        """Write ``df`` with the given Spark save mode and return the number of rows written."""

    def save(self, name: str, df: DataFrame, mode: SaveMode = "replace") -> int:
        """Save ``df`` and return the number of rows written.

        If the table exists, ``replace`` overwrites it, ``append`` adds rows to it, matching
        columns by name, and ``fail`` raises :class:`TableExistsError`.
        """
        if mode not in _SPARK_MODES:
            raise ValueError(f"mode must be one of {list(_SPARK_MODES)}, not {mode!r}")
        if mode != "replace" and self.exists(name):
            if mode == "fail":
                raise TableExistsError(f"table {name} already exists")
            target_columns = self.load(name).columns
            if sorted(target_columns) != sorted(df.columns):
                raise ColumnError(
                    f"cannot append {df.columns} to {name}, which has {target_columns}"
                )
            df = df.select(*map(column, target_columns))
        return self._write(name, df, _SPARK_MODES[mode])

    def query(
        self,
        sql: str,
        tables: Sequence[str],
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run Spark SQL over the named stored tables, binding ``:name`` markers to ``parameters``.

        Spark evaluates the statement, so joins and grouping compare strings exactly even if the
        database collation ignores case or trailing spaces. The tables are exposed as CTEs scoped
        to this statement.
        """
        dataframes = {
            f"table{index}": self.load(name) for index, name in enumerate(tables)
        }
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
            for placeholder, name in zip(dataframes, tables)
        )
        statement = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} (\n{statement}\n)", args=dict(parameters or {}), **dataframes
        )
