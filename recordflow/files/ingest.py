"""Incremental, exactly-once ingestion of loan files from an inbox directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    min_by,
    regexp_extract,
    sha2,
    struct,
    translate,
    xxhash64,
)

from recordflow.files.contents import STATUS_OK, parse_file_records, with_status
from recordflow.functions.columns import first_matching_label
from recordflow.operators.joins import lookup_join
from recordflow.plans.keyed import typed_loans
from recordflow.sinks.table_group import TableGroup
from recordflow.sources.inbox import Inbox
from recordflow.workspace import materialize

STAGING = "staging"
LEDGER = "ledger"
QUARANTINE = "quarantine"

_TIMESTAMPED_PATH_PATTERN = (
    r"(?:\A|/)(\d{4}-\d\d-\d\d)/(\d\d-\d\d-\d\d(?:\.\d+)?)_(-?\d+)(?:_[^/]*)?\.csv\z"
)


def build_timestamped_path(received_at: Column, file_id: Column) -> Column:
    """Build a ``<day>/<time>_<file id>.csv`` path from a file's arrival timestamp and id."""
    timestamp = translate(received_at.cast("string"), " :", "/-")
    return concat(timestamp, lit("_"), file_id.cast("string"), lit(".csv"))


def _with_arrival_metadata(files: DataFrame) -> DataFrame:
    """Parse ``file_id`` and ``received_at`` from the path, falling back to path hash and mtime."""
    day, time, file_id = (
        regexp_extract("file_path", _TIMESTAMPED_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    timestamp = concat_ws(" ", day, translate(time, "-", ":")).try_cast("timestamp_ntz")
    return files.withColumns(
        {
            "file_id": coalesce(file_id.try_cast("long"), xxhash64("file_path")),
            "received_at": coalesce(timestamp, "modified_at"),
        }
    ).drop("modified_at")


class InboxIngest:
    """Incrementally ingest loan files from ``inbox_dir`` into three tables under ``target``.

    ``staging`` contains the typed loans. ``ledger`` records each file's outcome: ``loaded``,
    ``rejected`` (invalid) or ``resent`` (skipped because its content duplicates an earlier file).
    ``quarantine`` contains rejected files and their failure reasons. Each run commits all three
    atomically, so an interruption never loses or duplicates a file. The inbox is never modified.
    """

    def __init__(self, spark: SparkSession, inbox_dir: str, target: str):
        self.inbox = Inbox(spark, inbox_dir)
        self.tables = TableGroup(spark, target)

    def run(self, start_at: str = "") -> None:
        """Ingest files that are not yet in the ledger, without rereading processed files.

        Files and subdirectories whose names sort before ``start_at`` are pruned from the listing.
        With one subdirectory per day, this bounds the work per run as the inbox grows.
        """
        listing = self.inbox.list_files(start_at)
        if self.tables.exists(LEDGER):
            processed_files = self.tables.read(LEDGER).filter(
                col("file_path") >= start_at
            )
            listing = listing.join(processed_files, "file_path", "left_anti")
        files = _with_arrival_metadata(self.inbox.read_files(listing)).withColumns(
            {"file_kind": lit("loans"), "text_hash": sha2("file_text", 256)}
        )
        files = materialize(with_status(files), "new-files")
        invalid_files = files.filter(col("status") != STATUS_OK)
        with self.tables.commit():
            entries = materialize(self._ledger_entries(files), "ledger-entries")
            self.tables.append(LEDGER, entries)
            files_to_load = entries.filter(col("outcome") == "loaded")
            records = parse_file_records(
                lookup_join(files, files_to_load, "file_path", "left_semi")
            )
            self.tables.append(STAGING, typed_loans(records, keep=["file_id"]))
            self.tables.append(
                QUARANTINE,
                invalid_files.selectExpr(
                    "file_id", "file_path", "status AS reason", "file_text"
                ),
            )

    def _ledger_entries(self, files: DataFrame) -> DataFrame:
        columns = ["file_id", "file_path", "received_at", "text_hash", "status"]
        new_files = files.select(*columns, lit(True).alias("is_new"))
        candidates = new_files
        if self.tables.exists(LEDGER):
            loaded_files = self.tables.read(LEDGER).filter(col("outcome") == "loaded")
            prior_matches = lookup_join(
                loaded_files, new_files, "text_hash", "left_semi", lookup_repeats=True
            )
            candidates = new_files.union(prior_matches.select(*columns, lit(False)))
        arrival_order = struct("is_new", "received_at", "file_id", "file_path")
        originals = candidates.groupBy("text_hash").agg(
            min_by("file_path", arrival_order).alias("original")
        )
        outcome_conditions = {
            "rejected": col("status") != STATUS_OK,
            "resent": col("original") != col("file_path"),
        }
        return lookup_join(new_files, originals, "text_hash").select(
            *columns,
            first_matching_label(outcome_conditions, otherwise="loaded").alias(
                "outcome"
            ),
        )
