"""Compare the parsers with plain Python on all short strings built from edge-case characters."""

import math
import re
from datetime import date, datetime
from itertools import product

from tests.odd_archive import EDGE_CASE_DATES, EDGE_CASE_INTEGERS, EDGE_CASE_NUMBERS
from tests.support import make_df, collect_rows
from tillhouse.functions import parsing

ASCII_WHITESPACE = " \t\n\v\f\r"
SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in product("07+-. \n\x1fed٣", repeat=length)
]


def parse_texts(spark, texts, parser) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", parser("text"))))


def test_read_integer_matches_python_reference(spark):
    def expected(text):
        stripped = (text or "").strip(ASCII_WHITESPACE)
        is_bigint = (
            re.fullmatch("[+-]?[0-9]+", stripped) and -(2**63) <= int(stripped) < 2**63
        )
        return int(stripped) if is_bigint else None

    texts = [
        *SHORT_TEXTS,
        *EDGE_CASE_INTEGERS,
        "0" * 30 + "7",
        str(2**63 - 1),
        "7L",
        "\xa07",
    ]
    assert parse_texts(spark, texts, parsing.read_integer) == {
        text: expected(text) for text in texts
    }


def test_read_integer_returns_null_on_overflow(spark):
    parsed = parse_texts(
        spark, ["2147483647", "2147483648"], lambda t: parsing.read_integer(t, "int")
    )
    assert parsed == {"2147483647": 2**31 - 1, "2147483648": None}


def test_read_number_matches_python_reference(spark):
    def expected(text):
        stripped = (text or "").strip(ASCII_WHITESPACE)
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        return (
            float(stripped) if is_decimal and math.isfinite(float(stripped)) else None
        )

    texts = [
        *SHORT_TEXTS,
        *EDGE_CASE_NUMBERS,
        "1e308",
        "-1E309",
        "9" * 400,
        "0X1P3",
        "-0x1p3",
        "inf",
    ]
    assert parse_texts(spark, texts, parsing.read_number) == {
        text: expected(text) for text in texts
    }


def test_read_date_matches_python_reference(spark):
    def expected(text):
        for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y-%m-%dT%H:%M:%S"):
            try:
                return datetime.strptime((text or "").strip(" "), date_format).date()
            except ValueError:
                continue
        return None

    fields = [
        "",
        "0",
        "2",
        "02",
        "13",
        "29",
        "31",
        "002",
        "0000",
        "2024",
        "2026",
        "12026",
    ]
    texts = [
        separator.join(parts)
        for separator in "-/"
        for parts in product(fields, repeat=3)
    ]
    texts += [
        f"2026-03-07T{time}" for time in ("", "9:05", "9:5:0", "9:60:00", "09:05:00Z")
    ]
    texts += [
        *EDGE_CASE_DATES,
        " 7/3/2026 ",
        " 3-7-2026 ",
        "7/3/2026T09:05:00",
        "1582-10-10",
    ]
    assert parse_texts(spark, texts, parsing.read_date) == {
        text: expected(text) for text in texts
    }


def test_read_strict_date_accepts_only_iso_dates(spark):
    invalid = [
        "2026-3-7",
        " 2026-03-07",
        "07/03/2026",
        "2026-03-07T09:05:00",
        "2026-02-30",
    ]
    parsed = parse_texts(spark, ["2026-03-07", *invalid], parsing.read_strict_date)
    assert parsed == {"2026-03-07": date(2026, 3, 7), **dict.fromkeys(invalid)}


def test_read_clock_minutes_returns_minutes_since_midnight(spark):
    expected = {"0:00": 0, "8:05": 485, "08:05": 485, "24:00": 1440}
    expected |= dict.fromkeys(
        ["24:01", "8:5", "08h00", " 8:00", "8:00\n", "late", None]
    )
    assert parse_texts(spark, expected, parsing.read_clock_minutes) == expected
