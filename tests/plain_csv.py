"""A character-by-character CSV reader, against which the expressions are checked."""

from __future__ import annotations

import re
from datetime import date

from recordflow.functions.text import MISSING_TOKENS, WHITE_SPACE
from recordflow.sources.schemas import LOAN_COLUMNS


def read(text: str) -> tuple[list[list[str]], bool]:
    """The complete records of ``text``, and whether it ends inside a quoted field."""
    records = []
    fields = []
    value = ""
    state = "start"
    for piece in re.findall(r"(?s)\r\n|.", text.removeprefix("\ufeff")) + [None]:
        if state == "quoted":
            if piece is None:
                return records, True
            state, value = (
                ("closing", value) if piece == '"' else (state, value + piece)
            )
        elif piece == '"' and state in ("start", "closing"):
            state, value = "quoted", value + ('"' if state == "closing" else "")
        elif piece == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif piece in ("\n", "\r\n", None):
            if fields or state != "start":
                records.append([*fields, value])
            fields, value, state = [], "", "start"
        else:
            state, value = "plain", value + piece
    return records, False


def find_malformed_records(text: str) -> list[tuple]:
    """The line, fault, expected and found fields, and text of every malformed record."""
    found, width, line_no, record = [], None, 1, ""
    for line in re.findall(r"[^\n]*\n|[^\n]+", text.removeprefix("\ufeff")):
        record += line
        parsed, left_open = read("\n" + record)
        if left_open:
            continue
        for fields in parsed:
            width = width or len(fields)
            if len(fields) > width:
                written = re.sub(r"\r?\n\Z", "", record)
                found.append((line_no, "too_many_fields", width, len(fields), written))
        line_no, record = line_no + record.count("\n"), ""
    return found + [(line_no, "open_quote", None, None, record)] * bool(record)


def header_names(text: str | None) -> list[str]:
    records, _ = read(text or "")
    return [
        name.strip(WHITE_SPACE).lower().replace(" ", "_")
        for name in (records or [[]])[0]
    ]


def status(text: str | None, kind: str | None) -> str:
    if text is None:
        return "unreadable"
    (records, left_open), names = read(text), header_names(text)
    if left_open:
        return "open_quote"
    if not records:
        return "empty"
    if max(map(len, records)) > len(names):
        return "too_many_fields"
    if len(set(names)) < len(names):
        return "header_collision"
    return (
        "ok"
        if ("customer_id" if kind == "customers" else "id") in names
        else "no_key_column"
    )


def rows(text: str, columns=LOAN_COLUMNS) -> list[tuple]:
    by_name = [dict(zip(header_names(text), record)) for record in read(text)[0][1:]]
    return [
        tuple(
            None if row.get(name, "") in MISSING_TOKENS else row[name]
            for name in columns
        )
        for row in by_name
    ]


def parse_id(text: str | None) -> int | None:
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0+)? *", text or "")
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def typed(row: tuple) -> tuple:
    id_, title, out, back, period, customer = row
    checkout = parse_date((out or "").replace('"', "").strip(WHITE_SPACE))
    return parse_id(id_), title, checkout, parse_date(back), period, parse_id(customer)
