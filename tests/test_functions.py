"""Tests for column expressions. The malformed input values are synthetic."""

import pytest
from pyspark.sql.functions import array, col, unix_micros

from claimloom.functions import dates
from claimloom.functions.codes import CodeMatch, normalize_code, to_alphanumeric_code
from claimloom.functions.identifiers import PatientKey, clean_token
from claimloom.session import changed_settings
from tests.support import parse_date, make_df, parse_datetime


def evaluate_expression(spark, expression, schema, *rows):
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [row[0] for row in df.select(expression).collect()]


def test_normalize_code_removes_punctuation_before_trimming_and_keeps_other_whitespace(
    spark,
):
    raw_codes = ["u58.13", ". 008-71 ", "\tU581", "U581\xa0", "é", None]
    normalized = evaluate_expression(
        spark, normalize_code("code"), "code string", *raw_codes
    )
    assert normalized == ["U5813", "00871", "\tU581", "U581\xa0", "É", None]


def test_to_alphanumeric_code_keeps_only_ascii_letters_and_digits(spark):
    assert evaluate_expression(
        spark, to_alphanumeric_code("code"), "code string", "\tu5.8\xa01é"
    ) == ["U581"]


@pytest.mark.parametrize(
    ("match", "expected"),
    [
        (CodeMatch.EXACT, [True, False, False, False, False]),
        (CodeMatch.IGNORE_CASE, [True, True, True, False, False]),
        (CodeMatch.UNDOTTED, [True, True, False, True, False]),
        (CodeMatch.CLEANED, [True, True, True, True, True]),
    ],
)
def test_matching_rules(spark, match, expected):
    pairs = [("U1", "U1"), ("u1", "U1"), ("U1", "u1"), (" u.1", "U1"), ("U-1", "U.1")]
    is_match = match.billed_key(col("billed")) == match.listed_key(col("listed"))
    assert (
        evaluate_expression(spark, is_match, "billed string, listed string", *pairs)
        == expected
    )


def test_parse_date_requires_valid_date_in_exact_format(spark):
    date_strings = [
        "2016-02-29",
        "2017-02-29",
        "2017-1-5",
        "2017-01-05\n",
        " 2017-01-05",
        "2017-01-05T10",
    ]
    date_strings += ["2017", "20170105", "0000-01-01", "NULL", "", None]
    parsed = evaluate_expression(
        spark, dates.parse_date(col("text")), "text string", *date_strings
    )
    assert parsed == [parse_date("2016-02-29")] + [None] * 11


def test_parse_date_supports_custom_formats(spark):
    date_expr = dates.parse_date(col("text"), ["yyyyMMdd", "MM/dd/yyyy"])
    parsed = evaluate_expression(
        spark,
        date_expr,
        "text string",
        "20170131",
        "01/31/2017",
        "31/01/2017",
        "1/3/2017",
    )
    assert parsed == [parse_date("2017-01-31"), parse_date("2017-01-31"), None, None]


def test_calendar_and_whole_months(spark):
    date_ranges = [
        ("2017-01-31", "2017-02-01"),
        ("2017-01-31", "2017-02-28"),
        ("2016-12-15", "2017-01-15"),
    ]
    months_expr = array(dates.calendar_months("a", "b"), dates.whole_months("a", "b"))
    month_diffs = evaluate_expression(
        spark,
        months_expr,
        "a date, b date",
        *((parse_date(a), parse_date(b)) for a, b in date_ranges)
    )
    assert month_diffs == [[1, 0], [1, 0], [1, 1]]


def test_weeks_start_on_monday(spark):
    week_starts = evaluate_expression(
        spark,
        dates.week_start("d"),
        "d date",
        parse_date("2017-01-01"),
        parse_date("2017-01-02"),
    )
    assert week_starts == [parse_date("2016-12-26"), parse_date("2017-01-02")]


def test_as_utc_instant_ignores_dst_in_session_time_zone(spark):
    dst_gap_timestamp = parse_datetime("2017-03-12T02:30:00.000001")
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        micros = unix_micros(dates.as_utc_instant("t"))
        assert evaluate_expression(
            spark, micros, "t timestamp_ntz", dst_gap_timestamp
        ) == [1489285800000001]


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (PatientKey(("a",), "zip"), [" x 1 ", None, None, ""]),
        (PatientKey(("a", "b"), "zip", trim_zip=True), [" x1", "y2", None, ""]),
        (
            PatientKey(("a",), "zip", True, True, separator="|"),
            ["x|1", None, None, "|"],
        ),
    ],
)
def test_patient_ids(spark, key, expected):
    rows = [(" x", "y", " 1 "), (None, "y", "2"), ("x", "y", None), ("", "y", "")]
    assert (
        evaluate_expression(
            spark, key.patient_id(), "a string, b string, zip string", *rows
        )
        == expected
    )


def test_clean_token_returns_null_for_blank_and_placeholder_tokens(spark):
    tokens = evaluate_expression(
        spark, clean_token("t"), "t string", " a0 ", " ", "000", "Null", "00\n", None
    )
    assert tokens == ["a0", None, None, None, "00\n", None]
