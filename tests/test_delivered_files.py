"""Tests for validating, parsing and ingesting the files delivered by branches."""

from __future__ import annotations

import os
from itertools import product

import pytest

from recordflow.errors import SourceError
from recordflow.files import contents, ingest, queries
from recordflow.sinks.warehouse import Warehouse
from recordflow.sources.schemas import CUSTOMER_COLUMNS, LOAN_COLUMNS
from tests import plain_csv
from tests.support import (
    to_multiset,
    make_df,
    make_df,
    run_sql,
    crash_before_commit,
    to_tuples,
)

FILES_SCHEMA = "file_id bigint, file_path string, file_kind string, file_text string"


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def archive(request):
    folder = request.getfixturevalue(request.param)
    query = "SELECT file_id, file_path, file_kind, file_text FROM extract_files"
    return folder, to_tuples(run_sql(folder, f"{query} ORDER BY received_at, file_id"))


def filter_valid_files(files, loans_only=False):
    return [
        file
        for file in files
        if plain_csv.status(file[3], file[2]) == "ok"
        and not (loans_only and file[2] == "customers")
    ]


def expected_shapes(files):
    return [
        (
            (
                file_id,
                "ok",
                len(plain_csv.header_names(text)),
                len(plain_csv.rows(text)),
            )
            if plain_csv.status(text, kind) == "ok"
            else (file_id, plain_csv.status(text, kind), None, None)
        )
        for file_id, _, kind, text in files
    ]


def expected_records(files):
    return [
        (file_id, row_number, *row)
        for file_id, _, _, text in filter_valid_files(files, loans_only=True)
        for row_number, row in enumerate(plain_csv.rows(text), start=1)
    ]


def test_parser_matches_reference_on_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for length in range(6)
        for chars in product('a,"\r\n', repeat=length)
    ]
    texts = bodies + [f"id,books\n{body}" for body in bodies]
    files = [(file_id, "f.csv", "loans", text) for file_id, text in enumerate(texts)]
    files_df = make_df(spark, FILES_SCHEMA, files).repartition(4)
    assert to_multiset(
        contents.validate_files(files_df, Warehouse.scratch(spark))
    ) == to_multiset(expected_shapes(files))
    assert to_multiset(
        contents.parse_file_records(contents.with_status(files_df))
    ) == to_multiset(expected_records(files))


def test_scan(spark, archive):
    folder, files = archive
    assert to_multiset(queries.csv_scan(spark, folder)) == to_multiset(
        expected_records(files)
    )


def test_guarded_scan(spark, archive):
    folder, files = archive
    assert to_multiset(queries.csv_scan_guarded(spark, folder)) == to_multiset(
        expected_shapes(files)
    )


def test_invalid_files_are_reported_and_can_fail_the_job(spark):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(1, "in/a.csv", "loans", "Id\n1"), (2, "in/b.csv", None, 'Id\n"')],
    )
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(SourceError, match="in/b.csv: open_quote"):
        contents.validate_files(files_df, warehouse, stop_on_failure=True)
    assert to_tuples(warehouse.load(contents.FAILED_FILES_TABLE)) == [
        (2, "in/b.csv", "open_quote")
    ]


def test_header_normalization(spark, archive):
    folder, files = archive
    expected = []
    for file_id, _, _, text in files:
        names = plain_csv.header_names(text)
        for index, name in enumerate(names):
            raw_name = plain_csv.read(text)[0][0][index]
            expected.append((file_id, index + 1, raw_name, name, names.count(name) > 1))
    assert to_multiset(queries.normalize_headers(spark, folder)) == to_multiset(
        expected
    )


def test_header_drift(spark, archive):
    folder, files = archive
    expected = []
    for file_id, _, kind, text in files:
        actual_columns = plain_csv.header_names(text)
        expected_columns = CUSTOMER_COLUMNS if kind == "customers" else LOAN_COLUMNS
        for name in {*actual_columns, *expected_columns} if actual_columns else ():
            if name not in actual_columns:
                expected.append((file_id, name, "absent"))
            elif name not in expected_columns:
                expected.append((file_id, name, "unexpected"))
            elif actual_columns.count(name) > 1:
                expected.append((file_id, name, "repeated"))
            elif actual_columns.index(name) != expected_columns.index(name):
                expected.append((file_id, name, "moved"))
    assert to_multiset(queries.header_drift(spark, folder)) == to_multiset(expected)


def test_audit_per_file(spark, archive):
    folder, files = archive
    expected = []
    for file_id, path, kind, text in filter_valid_files(files):
        rows = plain_csv.rows(text, ["customer_id" if kind == "customers" else "id"])
        keys = [
            key for (value,) in rows if (key := plain_csv.parse_id(value)) is not None
        ]
        counts = {
            "loaded rows": len(rows),
            "columns renamed": len(plain_csv.header_names(text)),
            "filtered rows": len(rows) - len(keys),
            "rows with pk violation": len(keys) - len(set(keys)),
        }
        for step, (label, count) in enumerate(counts.items(), start=1):
            action = f"{path.split('/')[-1]} {label}"
            expected.append((file_id, step, "load_and_clean_csv", action, count))
    assert to_multiset(queries.audit_load_per_file(spark, folder)) == to_multiset(
        expected
    )


def test_archive_ingest_deduplicates_files_by_content(spark, archive):
    folder, files = archive
    first_file_id_by_text = {}
    for file_id, _, _, text in filter_valid_files(files, loans_only=True):
        first_file_id_by_text.setdefault(text, file_id)
    expected = [
        (file_id, *loan)
        for text, file_id in first_file_id_by_text.items()
        for loan in map(plain_csv.typed, plain_csv.rows(text))
        if loan[0] is not None
    ]
    assert to_multiset(queries.folder_ingest_restartable(spark, folder)) == to_multiset(
        expected
    )


def test_ingest_handles_invalid_files_duplicates_and_crash(spark, tmp_path):
    inbox = tmp_path / "branch inbox"
    (inbox / "east").mkdir(parents=True)

    def write_file(name: str, content: bytes, mtime: int):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (mtime, mtime))

    def make_job() -> ingest.InboxIngest:
        return ingest.InboxIngest(spark, str(inbox), str(tmp_path / "store"))

    write_file("z.csv", b"Id\n1\n", mtime=100)
    write_file("a.csv", b"Id\n1\n", mtime=200)
    write_file("empty.csv", b"", mtime=300)
    write_file("_uploading.csv", b"Id\n9\n", mtime=300)
    make_job().run()
    # Synthetic input containing invalid UTF-8 bytes.
    write_file("east/garbled.csv", b"Id\n\xff\xfe", mtime=400)
    write_file("east/prêts (2).csv", b"ID \n2\n2\nx\n", mtime=400)
    write_file("east/z.csv", b"Id\n1\n", mtime=50)
    with crash_before_commit():
        make_job().run()
    assert to_tuples(make_job().tables.read(ingest.STAGING).select("book_pk")) == [(1,)]
    make_job().run()
    make_job().run()

    tables = make_job().tables
    assert to_multiset(tables.read(ingest.STAGING).select("book_pk")) == to_multiset(
        [(1,), (2,), (2,)]
    )
    assert sorted(
        to_tuples(tables.read(ingest.LEDGER).select("file_path", "outcome"))
    ) == [
        ("a.csv", "resent"),
        ("east/garbled.csv", "rejected"),
        ("east/prêts (2).csv", "loaded"),
        ("east/z.csv", "resent"),
        ("empty.csv", "rejected"),
        ("z.csv", "loaded"),
    ]
    reasons = dict(
        to_tuples(tables.read(ingest.QUARANTINE).select("file_path", "reason"))
    )
    assert reasons == {"empty.csv": "empty", "east/garbled.csv": "unreadable"}


def test_ingest_can_skip_earlier_days_and_lists_files_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recordflow.sources.inbox._ENTRIES_PER_BATCH", 2)
    files = [(f"day-{n % 2}/branch/{n}.csv", f"Id\n{n}\n") for n in range(10)]
    job = ingest.InboxIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    job.inbox.deliver(
        make_df(spark, "file_path string, file_text string", [*files, ("lost", None)])
    )
    for start_at, expected_ids in [
        ("day-1", range(1, 10, 2)),
        ("", range(10)),
        ("day-1", range(10)),
    ]:
        job.run(start_at)
        assert sorted(
            row[1] for row in to_tuples(job.tables.read(ingest.STAGING))
        ) == list(expected_ids)
    assert to_tuples(job.tables.read(ingest.QUARANTINE).select("reason")) == [
        ("unreadable",)
    ]


def test_ingest_raises_when_inbox_is_missing(spark, tmp_path):
    with pytest.raises(SourceError, match="does not exist"):
        ingest.InboxIngest(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "store")
        ).run()
