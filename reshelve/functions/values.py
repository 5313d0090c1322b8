"""Strict parsers for legacy prices, dates and ids. Invalid values become null and never fail a job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshelve.functions.text import (
    ColumnOrName,
    as_column,
    replace_literals,
    trim_spaces,
)
from reshelve.schemas import LONG, MONEY, MONEY_TOTAL

# Thousands separator and currency symbol used in legacy prices.
PRICE_FORMATTING_TOKENS = (",", "p$")
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy")

_DATE_PARTS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
}
_SECONDS_PER_DAY = 86_400


def strip_price_formatting(
    text: ColumnOrName, strip: Sequence[str] = PRICE_FORMATTING_TOKENS
) -> Column:
    """Remove formatting tokens and surrounding spaces from a price."""
    return trim_spaces(replace_literals(text, [(token, "") for token in strip]))


def parse_money(
    text: ColumnOrName, strip: Sequence[str] = PRICE_FORMATTING_TOKENS
) -> Column:
    """Parse a plain decimal amount under one million, rounding to cents with ties away from zero."""
    amount = strip_price_formatting(text, strip)
    return F.when(
        amount.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"), amount.try_cast(MONEY)
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Unlike a plain cast, this rejects whitespace."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast(LONG))


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date in any of ``formats``, which may use yyyy, MM, M, dd, d and punctuation.

    Rewriting to ISO order and casting is much faster than ``try_to_date``, which raises and catches an exception for
    every format that a value does not match.
    """
    text = trim_spaces(text)
    candidates = []
    for date_format in formats:
        tokens = re.findall("yyyy|MM?|dd?|.", date_format)
        pattern = (
            r"\A"
            + "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
            + r"\z"
        )
        iso = (
            text
            if date_format == "yyyy-MM-dd"
            else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        )
        candidates.append(F.when(text.rlike(pattern), iso))
    return F.coalesce(*candidates).try_cast("date")


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at which a date starts in UTC, regardless of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast(LONG) * _SECONDS_PER_DAY)
