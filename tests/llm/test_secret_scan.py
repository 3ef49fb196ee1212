"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, length, lit

from recordflow.llm import queries, screen
from recordflow.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from recordflow.sources.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST, to_multiset, make_df, settings, to_tuples

ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
VERSIONS_SCHEMA = "path string, revision int, text string"


def plain_findings(text: str | None, whole_match: bool = False) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def spans(findings: list[dict]) -> list[tuple]:
    return [tuple(finding.values()) for finding in findings]


def test_base_rules_match_reference_on_edge_case_long_and_secret_dense_texts(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "secret",
        ":",
        "=",
        " ",
        '"',
        "abc",
        "🦉",
        "\n",
        "AKIA",
        "B" * 8,
    ]
    noise = ["".join(rng.choices([*parts, HEX[:12]], k=40)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *noise,
        "secret: token: abcdefg",
        f"token={ACCESS} apikey='{HEX}'",
    ]
    texts += [f"{LONG_TEXT} {HEX}", f"é {ACCESS} " * 30_000, *[f"copied {HEX}"] * 150]
    docs = with_clashing_columns(documents(spark, texts))
    with settings(spark, NO_BROADCAST):
        scanned_df = SecretLedger(spark, rules=BASE_RULES).scan(docs)
        actual = to_tuples(scanned_df.select("doc_id", "findings").orderBy("doc_id"))
    assert [spans(findings) for _, findings in actual] == [
        plain_findings(text) for text in texts
    ]


def test_detects_additional_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "jwt": "eyJtYWRl.eyJ1cA.Tm9uZQ",
        "bearer": "made-up-for-this-test-only",
        "url_password": "made-up",
    }
    text = "{private_key} {jwt} Bearer {bearer} db://me:{url_password}@host:1/".format(
        **secrets
    )
    ((_, _, findings),) = to_tuples(SecretLedger(spark).scan(documents(spark, [text])))
    assert {kind: text[start:end] for kind, start, end in spans(findings)} == secrets


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    pin_rule = SecretRule("pin", r"PIN (\d+)", group=1, min_length=4)
    hex_rule = BASE_RULES[2]
    secret_text = f"PIN 12345 {HEX}"
    history = [
        ("a.txt", 1, secret_text),
        ("a.txt", 2, "mended"),
        ("copy.txt", 1, secret_text),
    ]

    def run_scan(rules, versions) -> tuple[int, dict]:
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
        report = to_tuples(ledger.scan(make_df(spark, VERSIONS_SCHEMA, versions)))
        pairs = to_tuples(ledger.entries().select("blob_id", explode("rule_versions")))
        assert len(set(pairs)) == len(pairs) and len(report) == len(versions)
        return len(pairs), {
            row[:2]: [span["kind"] for span in row[3]] for row in report if row[3]
        }

    def expected_findings(*kinds: str) -> dict:
        return {("a.txt", 1): list(kinds), ("copy.txt", 1): list(kinds)}

    assert run_scan([pin_rule], history) == (2, expected_findings("pin"))
    assert run_scan([pin_rule], history) == (2, expected_findings("pin"))
    assert run_scan(
        [pin_rule], [("moved.txt", 3, secret_text), (None, None, None)]
    ) == (
        3,
        {("moved.txt", 3): ["pin"]},
    )
    assert run_scan([pin_rule, hex_rule], history) == (
        5,
        expected_findings("pin", "hex"),
    )
    assert run_scan([replace(pin_rule, min_length=6), hex_rule], history) == (
        7,
        expected_findings("hex"),
    )


@pytest.mark.parametrize("screen_words", [1, screen.SCREEN_WORDS])
def test_incremental_scan_handles_new_texts_and_new_rule_together(
    spark, tmp_path, monkeypatch, screen_words
):
    # A one-word Bloom filter saturates almost immediately, so every text passes it.
    monkeypatch.setattr(screen, "SCREEN_WORDS", screen_words)
    texts = [f"{n % 400} {ACCESS} {HEX}" for n in range(450)]
    SecretLedger(spark, f"{tmp_path}/ledger", BASE_RULES[:2]).scan(
        documents(spark, texts[:300])
    )
    ledger = SecretLedger(spark, f"{tmp_path}/ledger", BASE_RULES)
    actual = to_tuples(
        ledger.scan(documents(spark, texts)).orderBy("doc_id").select("findings")
    )
    assert [spans(findings) for (findings,) in actual] == list(
        map(plain_findings, texts)
    )
    pairs = to_tuples(ledger.entries().select("blob_id", explode("rule_versions")))
    assert len(set(pairs)) == len(pairs) == 400 * len(BASE_RULES)


def test_redaction_masks_only_secrets(spark):
    expected = {
        f"{ACCESS} 🦉 password: 'made-up' é {HEX}": "# 🦉 password: '#' é #",
        f"token=x-{ACCESS}-{HEX}-y, z": "token=#, z",
        f"{ACCESS}{HEX[10:]}abc": "#",
        f"{ACCESS} " * 20_000: "# " * 20_000,
        **{text: text for text in [*EDGE_CASE_TEXTS, LONG_TEXT, "token=short"]},
    }
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows)).withColumn(
        "size", lit(-1)
    )
    redacted_df = SecretLedger(spark).redact(
        docs, mask="#", recompute={"size": length("text")}
    )
    assert redacted_df.dtypes == docs.dtypes
    assert to_multiset(redacted_df.select("doc_id", "text", "size")) == to_multiset(
        (doc_id, expected[text], -1 if expected[text] == text else len(expected[text]))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("method", [SecretLedger.scan, SecretLedger.redact])
def test_handles_empty_input(spark, method):
    assert to_tuples(method(SecretLedger(spark), documents(spark, []))) == []


def test_query_counts_and_lists_base_findings(spark, medium_tables):
    expected = []
    for doc_id, text, *_ in to_tuples(read_table(spark, medium_tables, "documents")):
        findings = plain_findings(text, whole_match=True)
        serialised_spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == rule.kind for finding in findings) for rule in BASE_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    assert to_multiset(
        queries.secret_findings(spark, medium_tables).drop("spans")
    ) == to_multiset(expected)
    assert any(row[1] and row[3] for row in expected)


def test_query_reports_full_assignment_span_but_applies_min_length_to_value(
    spark, tmp_path
):
    texts = ["🦉 Password: 'made-up'", f"token={HEX}", "password = short"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id")
    assert to_tuples(findings_df.select("spans", "base_sha256")) == [
        (serialised_spans, hashlib.sha256(serialised_spans.encode()).hexdigest())
        for serialised_spans in ("assign:2:20", "assign:0:38,hex:6:38", "")
    ]
