"""Tests for running each job from the command line."""

from __future__ import annotations

import shlex
from datetime import date

import pytest

from recordflow import catalog, cli
from tests.support import to_multiset, make_df, january_timestamp, loan, to_tuples


@pytest.fixture
def run(spark, extracts, small_tables, tmp_path):
    """Return a CLI runner that expands LOANS, CUSTOMERS, TABLES and an OUT prefix to paths."""
    paths = dict(zip(["LOANS", "CUSTOMERS"], extracts), TABLES=small_tables)

    def run_command(command: str) -> int:
        args = shlex.split(command.replace(" OUT", f" {tmp_path}/out"))
        return cli.main([paths.get(arg, arg) for arg in args], spark)

    return run_command


@pytest.mark.parametrize(
    ("command", "made"),
    [
        ("stage LOANS OUT", "books_ideal"),
        ("export-loans LOANS OUT", "books_ideal"),
        ("report LOANS CUSTOMERS OUT --threshold 1", "books_per_customer"),
        (
            "export-summary LOANS CUSTOMERS --target OUT --only sql",
            "books_per_customer",
        ),
        ("export-detail LOANS CUSTOMERS OUT --only csv", "audit_log"),
        ("publish LOANS CUSTOMERS --local OUT", "library_records"),
        ("publish LOANS CUSTOMERS --report-to OUT", "library_records_set_aside"),
        ("quarantine LOANS CUSTOMERS OUT", "loans_quarantine"),
        ("deduplicate LOANS OUT", "loans_discarded"),
        ("check-csv LOANS CUSTOMERS OUT", "malformed_records"),
        ("curate LOANS OUT", "loans_curated"),
        ("star LOANS CUSTOMERS OUT", "fact_loans"),
        (
            "apply-deliveries TABLES OUT 2025-01-01 2025-01-05",
            "loans/books_per_customer",
        ),
        ("refresh-months TABLES OUT 2025-01-01 2025-01-05", "checkout_month=2025-01"),
        ("query quality.period_to_days TABLES --output OUT", "_SUCCESS"),
    ],
)
def test_job_writes_expected_output(run, tmp_path, command, made):
    assert run(command) == 0
    assert (tmp_path / "out" / made).exists()


def test_errors_are_reported_by_exit_status(run, caplog):
    assert run("stage gone.csv OUT") == 1
    assert run("query reports.unheard_of OUT") == 1
    assert run("query typed_loans OUT") == 1 and "loans_raw.parquet" in caplog.text
    assert run("stream loan-detail OUT OUT") == 1
    assert run("score overdue-risk LOANS OUT") == 1
    for message in (
        "gone.csv",
        "there is no query",
        "needs --customers",
        "has no table weights",
    ):
        assert message in caplog.text


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in catalog.get_all_queries())


def test_saved_tables_can_be_queried_and_audited(spark, run, tmp_path):
    query = "'SELECT book_pk FROM books_ideal WHERE book_customer_fk = :card'"
    date_args = "--start book_checkout_date --end book_returned_date"
    assert run("stage LOANS OUT") == 0
    run(
        f"""sql OUT {query} --tables books_ideal --parameters '{{"card": 2}}' --output OUT/a"""
    )
    run(f"audit OUT/books_ideal --key book_pk {date_args} --output OUT/log")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/a")) == to_multiset(
        [(104,), (105,)]
    )
    audit_log = sorted(to_tuples(spark.read.parquet(f"{tmp_path}/out/log")))
    assert [entry[-1] for entry in audit_log] == [11, 0, 1, 1]


def test_jdbc_publish_verify_and_query(run, tmp_path, capsys):
    url = f"'jdbc:derby:{tmp_path}/database;create=true'"
    assert run(f"publish LOANS CUSTOMERS --local {url} --verify") == 0
    assert (
        run(
            f"""sql {url} 'SELECT MAX("Id") AS id FROM "library_records"' --in-database"""
        )
        == 0
    )
    assert "110" in capsys.readouterr().out
    assert run("sql OUT 'SELECT 1' --in-database") == 1


def test_trained_model_scores_extract(spark, run, tmp_path):
    assert run("train loan-duration LOANS OUT/model 2024-07-01") == 0
    assert run("score loan-duration LOANS OUT/model --output OUT/scored") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/scored")
        .filter("predicted_days >= 0")
        .count()
        == 11
    )


def test_stream_close_day_unused_and_show_commands(spark, run, tmp_path, capsys):
    delivery = (
        1,
        january_timestamp(1),
        january_timestamp(1),
        *loan("1", period="1 day"),
    )
    make_df(spark, "loan_deliveries", [delivery]).write.parquet(f"{tmp_path}/out/feed")
    assert run("stream overdue-alerts OUT/feed OUT/store --batch-bytes 1000000") == 0
    assert run("close-day OUT/store 2025-01-09") == 0
    make_df(spark, "loan_deliveries", [delivery]).write.parquet(
        f"{tmp_path}/out/feed", "append"
    )
    assert run("stream overdue-alerts OUT/feed OUT/store") == 0
    assert run("unused OUT/store") == 0
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and all("/write_no=1/" in path for path in unused_dirs)
    assert run("show OUT/store") == 0
    assert capsys.readouterr().out.split() == [
        "loan_versions",
        "overdue_alerts",
        "pending_loans",
    ]
    assert run("show OUT/store overdue_alerts --output OUT/alerts") == 0
    assert to_tuples(spark.read.parquet(f"{tmp_path}/out/alerts")) == [
        (1, date(2025, 1, 3), 1, 1, 1)
    ]
