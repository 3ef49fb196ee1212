"""File ingestion queries that run on the ``extract_files`` archive table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.files import contents, ingest
from recordflow.operators.sizing import repartition_if_needed
from recordflow.sinks.warehouse import Warehouse
from recordflow.sources.inbox import Inbox
from recordflow.sources.replay import split_by_received_day
from recordflow.sources.tables import read_table
from recordflow.workspace import new_scratch_folder


def _read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_files")


def _read_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_extract_files(spark, data_dir).filter(~contents.is_customer_file())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid loan files into one DataFrame, keeping the fields as strings.

    Branches reorder columns, change header case and add columns, so fields are matched by
    normalized header. Each record keeps its ``file_id`` and its record number within the file.
    """
    return contents.parse_file_records(
        contents.with_status(_read_loan_files(spark, data_dir))
    )


def csv_scan_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file and return its column and row counts, or its rejection reason.

    An invalid file does not fail the job. Valid files have the status ``ok``. Rejected files are
    also saved with their paths so they can be returned to the branch.
    """
    return contents.validate_files(
        _read_extract_files(spark, data_dir), Warehouse.scratch(spark)
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's headers with their normalized names and flag name collisions.

    Two headers that differ only in case or surrounding whitespace would map to the same column,
    which makes the file unusable.
    """
    return contents.list_header_names(_read_extract_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between each file's header and the expected schema.

    Columns are reported as ``absent``, ``unexpected``, ``repeated`` or ``moved``. This detects a
    change in a branch's export format before it surfaces as missing values.
    """
    return contents.detect_header_drift(_read_extract_files(spark, data_dir))


def audit_load_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four load audit entries for each valid file.

    The entries count loaded records, renamed columns, records with a missing key and duplicates
    beyond the first record per key, so a problem can be traced to a single delivery.
    """
    return contents.audit_files(_read_extract_files(spark, data_dir))


def folder_ingest_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived loan files through an inbox in two runs and return the staging table.

    Each run reads only files not yet recorded in the ledger. Invalid files are quarantined, and
    files with previously seen content are skipped as duplicates.
    """
    inbox_dir = new_scratch_folder(spark, "inbox")
    target_dir = new_scratch_folder(spark, "ingest")
    job = ingest.InboxIngest(spark, inbox_dir, target_dir)
    path = ingest.build_timestamped_path(col("received_at"), col("file_id"))
    for batch in split_by_received_day(_read_loan_files(spark, data_dir), parts=2):
        job.inbox.deliver(repartition_if_needed(batch).withColumn("file_path", path))
        job.run()
    return job.tables.read(ingest.STAGING)
