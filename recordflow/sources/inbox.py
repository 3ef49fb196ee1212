"""A landing folder of many small files, listed and read on the executors.

Spark's built-in file sources hold the whole listing on the driver, omit empty files, and either
fail on unreadable files or skip them silently. An inbox needs an audit record of every file, so
it is read through Arrow's file systems (local, HDFS, S3, GCS) instead.

The task functions are nested so that they are pickled by value and executors need only PyArrow.
"""

from __future__ import annotations

import os
import re
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordflow import filesystem
from recordflow.errors import SourceError
from recordflow.session import get_shuffle_partitions

_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000
_NOT_UTF8 = b"\xff"


class Inbox:
    """The files under ``folder``, identified by their relative ``file_path``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        uri = re.sub(r"^s3[an]:", "s3:", filesystem.qualify_path(spark, folder))
        self._system, self._root = fs.FileSystem.from_uri(quote(uri, safe="/:@"))

    def list_files(self, start_at: str = "") -> DataFrame:
        """List each file's ``file_path`` and ``modified_at`` (UTC), scanning subfolders in parallel.

        Top-level names that sort before ``start_at`` are skipped. Following Spark's convention,
        names that start with a dot or an underscore are hidden, so a sender can upload under such a
        name and rename the file when it is complete. Local listings are streamed; for remote
        storage, Arrow returns one whole directory listing at a time.
        """
        if not filesystem.exists(self.spark, self.folder):
            raise SourceError(f"the inbox {self.folder} does not exist")
        arrow_fs, root = self._system, self._root
        fields = [("file_path", pa.string()), ("modified_at", pa.timestamp("us"))]
        schema = pa.schema([*fields, ("is_file", pa.bool_())])

        def iter_children(folder: str):
            if isinstance(arrow_fs, fs.LocalFileSystem):
                with os.scandir(folder) as entries:
                    yield from (arrow_fs.get_file_info(entry.path) for entry in entries)
            else:
                yield from arrow_fs.get_file_info(
                    fs.FileSelector(folder, allow_not_found=True)
                )

        def walk(folder: str, recursive: bool):
            for info in iter_children(folder):
                is_file = info.type != fs.FileType.Directory
                yield info.path[len(root) + 1 :], (info.mtime_ns or 0) // 1000, is_file
                if recursive and not is_file:
                    yield from walk(info.path, recursive)

        def expand_listing(entries_df: DataFrame, recursive: bool) -> DataFrame:
            def expand_folders(batches):
                for batch in batches:
                    yield batch.filter(batch["is_file"]).cast(schema)
                    for entry in batch.to_pylist():
                        if entry["is_file"]:
                            continue
                        child_entries = walk(
                            f"{root}/{entry['file_path']}".rstrip("/"), recursive
                        )
                        while chunk := list(islice(child_entries, _ENTRIES_PER_BATCH)):
                            yield pa.record_batch(list(zip(*chunk)), schema=schema)

            return entries_df.mapInArrow(expand_folders, entries_df.schema.toNullable())

        root_df = self.spark.range(1, numPartitions=1).select(
            lit("").alias("file_path"),
            lit(None).cast("timestamp_ntz").alias("modified_at"),
            lit(False).alias("is_file"),
        )
        top_level_df = expand_listing(root_df, recursive=False).filter(
            col("file_path") >= start_at
        )
        entries_df = expand_listing(self._dealt_out(top_level_df), recursive=True)
        is_hidden = col("file_path").rlike("(^|/)[._]")
        return entries_df.filter(col("is_file") & ~is_hidden).drop("is_file")

    def read_files(self, listing_df: DataFrame) -> DataFrame:
        """Add ``file_text`` with each file's contents, or null if it is unreadable or not UTF-8."""
        arrow_fs, root = self._system, self._root

        def read_text(path: str) -> str | None:
            try:
                with arrow_fs.open_input_file(f"{root}/{path}") as file:
                    return file.read().decode()
            except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                # Other errors may be transient, so they fail the task and Spark retries it.
                return None

        def add_file_text(batches):
            for batch in batches:
                texts, buffered_size = [], 0
                for files_read, path in enumerate(
                    batch["file_path"].to_pylist(), start=1
                ):
                    texts.append(read_text(path))
                    buffered_size += len(texts[-1] or "")
                    if buffered_size >= _BYTES_PER_BATCH or files_read == len(batch):
                        chunk = batch.slice(files_read - len(texts), len(texts))
                        yield chunk.append_column(
                            "file_text", pa.array(texts, pa.string())
                        )
                        texts, buffered_size = [], 0

        schema = listing_df.withColumn("file_text", lit(None).cast("string")).schema
        return self._dealt_out(listing_df).mapInArrow(add_file_text, schema)

    def deliver(self, files_df: DataFrame) -> None:
        """Write each ``file_text`` verbatim to its ``file_path``; nulls become invalid UTF-8."""
        arrow_fs, root = self._system, self._root

        def write_files(batches):
            for batch in batches:
                for file in batch.to_pylist():
                    if ".." in file["file_path"].split("/"):
                        raise ValueError(f"{file['file_path']} lies outside the inbox")
                    path = f"{root}/{file['file_path']}"
                    arrow_fs.create_dir(path.rpartition("/")[0])
                    with arrow_fs.open_output_stream(path, compression=None) as stream:
                        text = file["file_text"]
                        stream.write(_NOT_UTF8 if text is None else text.encode())
                yield batch.select(["file_path"])

        arrow_fs.create_dir(root)
        written_df = files_df.select("file_path", "file_text").mapInArrow(
            write_files, "file_path string"
        )
        written_df.write.format("noop").mode("append").save()

    def _dealt_out(self, entries_df: DataFrame) -> DataFrame:
        num_partitions = min(
            get_shuffle_partitions(self.spark),
            4 * self.spark.sparkContext.defaultParallelism,
        )
        return entries_df.repartition(num_partitions, "file_path")
