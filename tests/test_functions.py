"""Tests for the column functions that parse and normalize values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from recordflow.functions import dates, names, numbers, periods, text
from tests.support import make_df, settings, to_tuples


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(function("value")))]


def assert_cases_in_both_ansi_modes(spark, function, cases: dict):
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_missing_to_null_matches_only_exact_tokens(spark):
    cases = dict.fromkeys([None, "", "NaN", "#N/A N/A", "null", "<NA>"])
    assert_cases_in_both_ansi_modes(
        spark,
        text.missing_to_null,
        cases | {value: value for value in (" ", "NaN ", "Null")},
    )


def test_trimming_and_case_folding_handle_unicode_whitespace(spark):
    assert_cases_in_both_ansi_modes(
        spark, text.trim_text, {"\t a  b\xa0\u3000": "a  b", "\x1fa": "\x1fa", " ": ""}
    )
    assert_cases_in_both_ansi_modes(
        spark,
        text.fold_text,
        {" Salt\xa0\nROADS ": "salt roads", "ДЮНА": "дюна", "\t": None},
    )


def test_whitespace_constant_matches_unicode_property(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    matches = apply(
        spark, lambda column: col(column).rlike(text.WHITE_SPACE_PATTERN), characters
    )
    assert (
        "".join(c for c, is_space in zip(characters, matches) if is_space)
        == text.WHITE_SPACE
    )


def test_quotes_are_all_removed_and_counted(spark):
    assert_cases_in_both_ansi_modes(
        spark, text.strip_quotes, {'"a""b"': "ab", None: None}
    )
    assert_cases_in_both_ansi_modes(
        spark, text.character_count, {'"a""b"': 4, "a": 0, None: None}
    )
    assert_cases_in_both_ansi_modes(
        spark, lambda column: text.character_count(column, "."), {"a.b.c": 2}
    )


def test_fill_missing_and_value_shape(spark):
    assert_cases_in_both_ansi_modes(
        spark,
        lambda column: text.fill_missing(column, "Nobody"),
        {None: "Nobody", "A": "A"},
    )
    assert_cases_in_both_ansi_modes(
        spark, text.value_shape, {'"1/02/24" Zé': '"9/99/99" aé'}
    )


def test_header_normalization_matches_in_python_and_spark(spark):
    cases = {" Book  Title\xa0": "book__title", "ID": "id", "a\tb": "a\tb", "": ""}
    assert_cases_in_both_ansi_modes(spark, text.normalized_name, cases)
    assert {header: text.normalize_name(header) for header in cases} == cases


def test_exact_and_truncated_integers(spark):
    valid = {
        "7": 7,
        " 007 ": 7,
        "+7.00": 7,
        "-3": -3,
        "300000000000000001.0": 300000000000000001,
    }
    valid |= {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 50 + "1": 1}
    invalid = dict.fromkeys(
        [None, "NaN", "L-7", "7.", ".5", "1e3", "\t7", "7\n", "٧", str(2**63)]
    )
    assert_cases_in_both_ansi_modes(
        spark, numbers.exact_integer, valid | invalid | {"7.5": None}
    )
    assert_cases_in_both_ansi_modes(
        spark,
        numbers.truncated_integer,
        valid | invalid | {"7.9": 7, "-7.9": -7, "-0.5": 0},
    )


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (numbers.exact_integer, ["7.0", "NaN", None], ["7.5", "L-7"]),
        (numbers.truncated_integer, ["7.5"], [None, "NaN", "L-7"]),
        (periods.period_days, ["2 weeks", "1 month", None], ["two weeks", "2weeks"]),
    ],
)
def test_conversions_raise_only_in_strict_mode(spark, function, accepted, refused):
    def convert_strict(column):
        return function(column, errors="raise")

    assert apply(spark, convert_strict, accepted) == apply(spark, function, accepted)
    for value in refused:
        with pytest.raises(PySparkException, match=value or "<missing>"):
            apply(spark, convert_strict, [value])
    with pytest.raises(ValueError, match="errors must be"):
        function("value", errors="ignore")


def test_period_parsing(spark):
    valid = {"2 weeks": 14, "3 WEEKS": 21, "-1 week": -7, " 10 Days ": 10, "0 days": 0}
    valid |= {
        "1 week 3 days": 7,
        "3 days 1 week": 21,
        "5 weekdays": 35,
        "2\xa0weeks": 14,
    }
    valid |= {"999999999 weeks": 6999999993}
    other_units = ["1 month", "14", ""]
    unparseable = ["two weeks", "2weeks", "1.5 weeks", "1234567890 days"]
    assert_cases_in_both_ansi_modes(
        spark,
        periods.period_days,
        valid | dict.fromkeys([*other_units, *unparseable, None]),
    )
    assert_cases_in_both_ansi_modes(
        spark,
        periods.period_status,
        dict.fromkeys(valid, "ok")
        | dict.fromkeys(other_units, "other_unit")
        | dict.fromkeys(unparseable, "unreadable"),
    )


def test_date_parsing_is_day_first_and_rejects_surrounding_text(spark):
    feb_1 = date(2023, 2, 1)
    valid = {"01/02/2023": feb_1, "1/2/2023": feb_1, "29/02/2024": date(2024, 2, 29)}
    valid |= {
        "10/04/2063": date(2063, 4, 10),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    }
    malformed = [
        "32/05/2023",
        "29/02/2023",
        "01/02/23",
        "2023-02-01",
        "01/01/0000",
        "0/1/2023",
        "",
    ]
    invalid = dict.fromkeys([*malformed, None, "01/02/2023 x", "x\n01/02/2023"])
    quoted, padded = '"01/02/2023"', '" 01/02/2023"\n'
    assert_cases_in_both_ansi_modes(
        spark, dates.day_first_date, valid | invalid | {quoted: None, padded: None}
    )
    assert_cases_in_both_ansi_modes(
        spark, dates.unquoted_date, valid | invalid | {quoted: feb_1, padded: None}
    )
    assert_cases_in_both_ansi_modes(
        spark, dates.cleaned_date, valid | invalid | {quoted: feb_1, padded: feb_1}
    )


def test_flags_are_never_null(spark):
    checkout_date = date(2024, 2, 15)
    return_dates = [
        date(2024, 2, 29),
        date(2024, 3, 1),
        checkout_date,
        date(2024, 2, 14),
        None,
    ]
    loans_df = make_df(
        spark,
        "out date, back date",
        [(checkout_date, return_date) for return_date in return_dates],
    )
    duration = dates.duration_days("out", "back")
    flags_df = loans_df.select(
        duration,
        dates.overdue_flag(duration, lit(14)),
        dates.overdue_label(duration, lit(14)),
        dates.date_order_flag("out", "back"),
    )
    assert to_tuples(flags_df) == [
        (14, False, "No", False),
        (15, True, "Yes", False),
        (0, False, "No", False),
        (-1, False, "No", True),
        (None, False, "No", False),
    ]


def test_period_labels(spark):
    labels = apply(
        spark,
        lambda column: dates.period_labels(dates.month_number(column)),
        [date(24, 12, 31), None],
        "date",
    )
    assert labels == [["0024-12", "0024", "all"], ["unknown", "all"]]


def test_hour_start_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hour_starts = apply(
            spark, dates.hour_start, [dst_gap_timestamp], "timestamp_ntz"
        )
    assert hour_starts == [datetime(2025, 3, 9, 2)]


def test_name_tokens_ignore_order_case_accents_and_nicknames(spark):
    spellings = ["Zoe Orn", "ORN, Zoe ", "Zoé Ørn", 'Zoé "Zo" Orn']
    assert apply(spark, names.name_words, spellings) == [["orn", "zoe"]] * 4
