"""Tests for parsing and formatting prices, dates, barcodes and notes. All values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reshelve import SITE, Site
from reshelve.functions.barcodes import (
    normalize_fine_barcode,
    normalize_holding_barcode,
    normalize_loan_barcode,
)
from reshelve.functions.text import (
    clean_phone,
    compose_note,
    letters_and_digits,
    location_key,
    replace_literals,
    value_pattern,
    word_set,
)
from reshelve.functions.values import (
    parse_date,
    parse_integer,
    parse_money,
    utc_day,
    utc_midnight,
)
from tests.brute_force import formats
from tests.support import evaluate, text_batch_strategy

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
CASES = {
    "money": (
        parse_money,
        {
            "p$1,234.50": Decimal("1234.50"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            " 8. ": Decimal("8.00"),
            "+.75": Decimal("0.75"),
            "p,$5": Decimal("5.00"),
            "999999.994": Decimal("999999.99"),
            "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        }
        | dict.fromkeys(
            [
                "999999.995",
                "9" * 50,
                "1e3",
                "$5",
                "P$5",
                "5\t",
                "5\n",
                ".",
                "p$",
                "",
                "٥",
                None,
            ]
        ),
    ),
    "date": (
        parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            " 00010101 ": date(1, 1, 1),
            "10/5/1582": date(1582, 10, 5),
        }
        | dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-2-9",
                "3/4/99",
                "2011",
                "13/1/2020",
                "20240101\n",
                "",
                None,
            ]
        ),
    ),
    "integer": (
        parse_integer,
        {"+007": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys([str(2**63), " 7", "7.0", "-", "", None]),
    ),
    "loan barcode": (
        lambda text: normalize_loan_barcode(text, SITE),
        {
            "0042x": "33577000000042",
            "\t-7": "33577-00000007",
            "4 2": "33577000000004",
            "335771": "335771",
        }
        | {"9" * 30: "33577" + "9" * 30}
        | dict.fromkeys(["", "-0", "none", None], "33577000000000"),
    ),
    "fine barcode": (
        lambda text: normalize_fine_barcode(text, SITE),
        {
            "4 2": "33577000000042",
            " 335 771": "335771",
            " 0": "0",
            "00": "33577000000000",
            "  ": "",
            None: "",
        },
    ),
    "holding barcode": (
        lambda text: normalize_holding_barcode(
            text, Site(barcode_prefix="X", barcode_width=3)
        ),
        {"7": "X007", "X7": "X7", "\t": "X000", "  ": "  ", "": "", None: None},
    ),
    "phone": (
        clean_phone,
        {"(100) 555-0100 x2": "100555-01002", "n/a": "", None: None},
    ),
    "location": (
        location_key,
        {" straße\t": "STRASSE\t", "café\xa0": "CAFÉ\xa0", None: None},
    ),
    "match key": (
        letters_and_digits,
        {f"Cafe{COMBINING_ACUTE} №2½!": "cafe2", "CAFÉ": "café", "--": ""},
    ),
    "words": (
        word_set,
        {"The cat,  the - HAT\tbox": ["cat", "hatbox", "the"], " / ": [], None: None},
    ),
    "pattern": (value_pattern, {"p$12.50": "A$99.99", " n/a é": " A/A é"}),
    "replacements": (
        lambda text: replace_literals(text, [("a.", "b"), ("bb", "c")]),
        {"a.bab": "cab", "bbb": "cb"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, expected = CASES[name]
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


@given(
    texts=text_batch_strategy(
        "0", "5", "99999", ".", ",", "p$", "p", "-", "+", " ", "e"
    )
)
def test_parse_money_matches_reference(spark, texts):
    assert evaluate(spark, parse_money, texts) == list(map(formats.price, texts))


@given(
    texts=text_batch_strategy(
        "0", "1", "02", "12", "29", "31", "2024", "0000", "/", "-", " "
    )
)
def test_parse_date_matches_reference(spark, texts):
    assert evaluate(spark, parse_date, texts) == list(map(formats.day, texts))


@given(days=st.lists(st.dates(), min_size=20))
def test_dates_round_trip_in_each_default_format(spark, days):
    texts = [f"{day.year:04}-{day.month:02}-{day.day:02}" for day in days]
    texts += [text.replace("-", "") for text in texts] + [
        f"{day.month}/{day.day}/{day.year:04}" for day in days
    ]
    assert evaluate(spark, parse_date, texts) == days * 3


@given(
    texts=text_batch_strategy(
        "33577", "0", "7", "123456", "-", "+", " ", "\v", "x", "\xa0"
    )
)
def test_normalize_loan_barcode_matches_reference_and_is_idempotent(spark, texts):
    normalized = evaluate(spark, lambda text: normalize_loan_barcode(text, SITE), texts)
    assert normalized == list(map(formats.long_barcode, texts))
    assert (
        evaluate(spark, lambda text: normalize_loan_barcode(text, SITE), normalized)
        == normalized
    )


def test_parse_date_accepts_custom_formats(spark):
    dates = evaluate(
        spark,
        lambda text: parse_date(text, ["d.M.yyyy"]),
        ["3.4.2020", "3x4x2020", "2020-04-03"],
    )
    assert dates == [date(2020, 4, 3), None, None]


def test_compose_note_skips_null_blank_and_zero_details(spark):
    rows = [["Late", "Atlas", "  ", "0", None], [None, "", " 0", "00", "\t"]]
    notes = evaluate(
        spark,
        lambda parts: compose_note(*(parts[i] for i in range(5))),
        rows,
        "array<string>",
    )
    assert notes == ["Late\nAtlas\n", "\n 0\n00\n\t\n"]


def test_date_and_timestamp_conversions_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc_midnight, [date(2024, 3, 1)], "date") == [
        datetime(2024, 3, 1, tzinfo=UTC)
    ]
