"""Partitioned Parquet tables that a long-running job updates atomically through one commit log."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_set,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from recordflow import filesystem
from recordflow.errors import SourceError, TableExistsError
from recordflow.operators.screening import bloom_filter_join, prefilter_by_keys
from recordflow.sinks.commit_log import CommitLog
from recordflow.sinks.key_ranges import MIN_KEY, range_start, is_range_boundary
from recordflow.workspace import temporary_table

KEYS_PER_RANGE_SETTING = "spark.recordflow.keysPerRange"

_WRITE, _RANGE = "write_no", "from_key"


@dataclass
class _TableState:
    """Table metadata that determines which writes are visible to readers.

    For an append-only table, all write IDs up to ``last_write`` are visible, except the aborted
    ones in ``stopped``. Other tables have ``ranges``, which pairs each range's start key with its
    write ID, or with ``None`` if the range is empty.
    """

    schema: dict[str, Any]
    key: str | None = None
    ranges: list[tuple[int, int | None]] = field(default_factory=list)
    last_write: int = 0
    stopped: list[int] = field(default_factory=list)


class TableGroup(CommitLog):
    """Tables under one folder whose writes are committed together atomically.

    Every write goes to new partitions, so an interrupted run leaves the last committed state
    readable, and every read is a plain scan. A table is either append-only or range-partitioned
    by an integer key, in which case a run reads and rewrites only the affected ranges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._keys_per_range = int(spark.conf.get(KEYS_PER_RANGE_SETTING, "5000000"))

    def names(self) -> list[str]:
        return sorted(self.note("tables", {}))

    def exists(self, table: str) -> bool:
        return table in self.names()

    def require(self, table: str) -> None:
        """Raise :class:`SourceError` unless the table has been created."""
        self._table(table)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df``. ``partition_by`` may be an integer column with low cardinality per run."""
        state = self._table(table, _TableState(df.schema.jsonValue(), partition_by))
        if state.ranges:
            raise ValueError(f"{table} is replaced, not appended to")
        state.stopped += self._begin_write(table, state)
        if state.key:
            writer = df.withColumn(_WRITE, lit(state.last_write)).write.mode("append")
            writer.partitionBy(state.key, _WRITE).parquet(f"{self.folder}/{table}")
        else:
            df.write.parquet(self._write_folder(table, state.last_write))
        self._record(table, state)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unkeyed table with ``df`` and return the stored rows."""
        state = _TableState(df.schema.jsonValue())
        state.last_write = self._table(table, state).last_write
        self._write_ranges(table, state, df, [MIN_KEY])
        return self.read(table)

    def replace_keys(
        self,
        table: str,
        df: DataFrame,
        key: str,
        clear: DataFrame | None = None,
        keys_per_range: int | None = None,
    ) -> None:
        """Delete rows whose non-null ``key`` is in ``df`` or ``clear``, then insert ``df``."""
        state = self._ranged_table(table, df, key)
        changes_df = df.withColumn("_is_row", lit(True))
        if clear is not None:
            changes_df = changes_df.unionByName(
                clear.select(key), allowMissingColumns=True
            )

        observation = Observation()
        starts_metric = array_join(
            self._touched_starts(state, keys_per_range), " "
        ).alias("all")
        with temporary_table(
            changes_df.observe(observation, starts_metric), "changes"
        ) as changes_df:
            affected_starts = [int(start) for start in observation.get["all"].split()]
            df = _repartition_by_key_range(
                changes_df.filter("_is_row").drop("_is_row"), key, affected_starts
            )
            if self._folders(table, state, affected_starts):
                existing_df = self._scan(table, state, affected_starts)
                df = bloom_filter_join(
                    existing_df, changes_df, key, "left_anti"
                ).unionByName(df)
            self._write_ranges(table, state, df, affected_starts)

    def create(self, table: str, df: DataFrame, key: str) -> None:
        """Create a table range-partitioned by the non-null ``key``, without staging ``df``.

        The keys are computed twice instead, so ``df`` must be deterministic.
        """
        if self.exists(table):
            raise TableExistsError(f"{self.folder} already has a table {table}")
        state = self._ranged_table(table, df, key)
        (affected_starts,) = df.agg(self._touched_starts(state)).first()
        self._write_ranges(
            table,
            state,
            _repartition_by_key_range(df, key, affected_starts),
            affected_starts,
        )

    def add_counts(
        self, table: str, deltas_df: DataFrame, key: str, count_col: str
    ) -> None:
        """Add each row's signed ``count_col`` to the stored row that matches on all other columns.

        ``deltas_df`` must be a materialised table. Rows whose count sums to zero are dropped.
        Unchanged rows are copied, nearly all of them without a shuffle.
        """
        group_cols = [name for name in deltas_df.columns if name != count_col]
        state = self._ranged_table(table, deltas_df, key)
        (affected_starts,) = deltas_df.agg(self._touched_starts(state)).first()

        def sum_counts(df: DataFrame) -> DataFrame:
            counts_df = df.groupBy(*group_cols).agg(F.sum(count_col).alias(count_col))
            return _repartition_by_key_range(
                counts_df.filter(col(count_col) != 0), key, affected_starts
            )

        if self._folders(table, state, affected_starts):
            existing_df = self._scan(table, state, affected_starts)
            candidates_df, unchanged_df = prefilter_by_keys(
                existing_df, deltas_df, xxhash64(*group_cols)
            )
            counts_df = unchanged_df.unionByName(
                sum_counts(candidates_df.unionByName(deltas_df))
            )
        else:
            counts_df = sum_counts(deltas_df)
        self._write_ranges(table, state, counts_df, affected_starts)

    def read(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table; later commits don't affect the result.

        If ``keys_df`` is given, return only rows with those keys and prune all other partitions.
        """
        state = self._table(table)
        df = self._scan_around(table, state, keys_df)
        if keys_df is None or not state.ranges:
            return df
        return bloom_filter_join(df, keys_df, state.key, "left_semi")

    def read_around(self, table: str, keys_df: DataFrame | None) -> DataFrame:
        """Return all rows of the partitions that :meth:`read` would scan, skipping the join."""
        return self._scan_around(table, self._table(table), keys_df)

    def read_between(self, table: str, first_key: int, last_key: int) -> DataFrame:
        """Return rows with keys in ``[first_key, last_key]``, scanning only overlapping ranges."""
        state = self._table(table)
        first_start = max(start for start, _ in state.ranges if start <= first_key)
        partitions = [
            start for start, _ in state.ranges if first_start <= start <= last_key
        ]
        return self._scan(table, state, partitions).filter(
            col(state.key).between(first_key, last_key)
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted ranges, without deleting them."""
        unused = set()
        for table in self.names():
            range_folders = filesystem.glob_paths(
                self.spark, self.folder, f"{table}/*/{_RANGE}=*"
            )
            unused |= set(range_folders) - set(self._folders(table, self._table(table)))
        return sorted(unused)

    def _table(self, table: str, default: _TableState | None = None) -> _TableState:
        metadata = self.note("tables", {}).get(table)
        if not (metadata or default):
            raise SourceError(f"{self.folder} has no table {table} yet")
        return _TableState(**metadata) if metadata else default

    def _ranged_table(self, table: str, df: DataFrame, key: str) -> _TableState:
        state = self._table(
            table, _TableState(df.schema.jsonValue(), key, [(MIN_KEY, None)])
        )
        if state.key != key or not state.ranges:
            raise ValueError(f"{table} is not kept by ranges of {key}")
        return state

    def _touched_starts(
        self, state: _TableState, keys_per_range: int | None = None
    ) -> Column:
        """Build an aggregate that collects the start keys of affected ranges, existing or new."""
        key = col(state.key)
        is_boundary = is_range_boundary(key, keys_per_range or self._keys_per_range)
        existing_starts = collect_set(range_start(key, dict(state.ranges)))
        return array_union(
            existing_starts, collect_set(when(is_boundary, key.cast("long")))
        )

    def _record(self, table: str, state: _TableState) -> None:
        self.set_note("tables", {**self.note("tables", {}), table: asdict(state)})

    def _begin_write(self, table: str, state: _TableState) -> range:
        """Reserve the next unused write ID and return the IDs that were skipped."""
        first_id = state.last_write + 1
        for write_id in count(first_id):
            marker_path = f"{self.folder}/{table}/_writes/{write_id}"
            if not filesystem.exists(self.spark, marker_path):
                filesystem.create_file(self.spark, marker_path, "")
                state.last_write = write_id
                return range(first_id, write_id)

    def _write_ranges(
        self, table: str, state: _TableState, df: DataFrame, starts: list[int]
    ) -> None:
        """Replace the contents of the ranges identified by ``starts`` with ``df``."""
        self._begin_write(table, state)
        folder = self._write_folder(table, state.last_write)
        if len(starts) == 1:
            df.write.parquet(f"{folder}/{_RANGE}={starts[0]}")
        elif starts:
            with_range_df = df.withColumn(_RANGE, range_start(col(state.key), starts))
            with_range_df.write.partitionBy(_RANGE).parquet(folder)
        written_names = set(filesystem.list_child_names(self.spark, folder))
        write_ids = dict(state.ranges)
        for start in starts:
            write_ids[start] = (
                state.last_write if f"{_RANGE}={start}" in written_names else None
            )
        state.ranges = sorted(write_ids.items())
        self._record(table, state)

    def _write_folder(self, table: str, write_id: int) -> str:
        return f"{self.folder}/{table}/{_WRITE}={write_id}"

    def _folders(
        self, table: str, state: _TableState, partitions: list[int] | None = None
    ) -> list[str]:
        """Return the folders for the given ``partitions``, or for the whole table by default."""
        if write_ids := dict(state.ranges):
            starts = filter(
                write_ids.get, write_ids if partitions is None else partitions
            )
            return [
                f"{self._write_folder(table, write_ids[s])}/{_RANGE}={s}"
                for s in starts
            ]
        if partitions is None:
            return [f"{self.folder}/{table}"]
        folders = (f"{self.folder}/{table}/{state.key}={value}" for value in partitions)
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _scan_around(
        self, table: str, state: _TableState, keys_df: DataFrame | None
    ) -> DataFrame:
        if keys_df is None or len(state.ranges) == 1:
            return self._scan(table, state)
        key = col(state.key)
        partition_col = range_start(key, dict(state.ranges)) if state.ranges else key
        partitions = [
            value for (value,) in keys_df.select(partition_col).distinct().collect()
        ]
        return self._scan(table, state, partitions)

    def _scan(
        self, table: str, state: _TableState, partitions: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        folders = self._folders(table, state, partitions)
        if state.ranges:
            return self.spark.read.schema(schema).parquet(*folders)
        columns = schema.fieldNames()
        write_id = col(_WRITE)
        reader = self.spark.read.schema(schema.add(_WRITE, "long"))
        df = reader.option("basePath", f"{self.folder}/{table}").parquet(*folders)
        return df.filter(
            (write_id <= state.last_write) & ~write_id.isin(state.stopped)
        ).select(columns)


def _repartition_by_key_range(df: DataFrame, key: str, starts: list[int]) -> DataFrame:
    """Rebalance rows by key range so that each range is written as a few large files."""
    if len(starts) <= 1:
        return df
    with_range_df = df.withColumn(_RANGE, range_start(col(key), starts))
    return with_range_df.hint("rebalance", _RANGE).drop(_RANGE)
