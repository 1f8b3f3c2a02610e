"""Numeric cleaning: counters, occurrence numbers, road numbers and km."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import null_if_missing, strip_space

# A plain decimal number: optional sign, digits with at most one dot,
# optional exponent.  A cast to double also accepts inf, nan, hex and the
# 1d / 1f suffixes; restricted to the characters below, the cast accepts
# exactly the plain decimal numbers, so no regular expression is needed.
DECIMAL_CHARS = "0123456789+-.eE"
# An integer of up to 18 digits converts to bigint exactly.
SMALL_INTEGER = r"^[+-]?[0-9]{1,18}$"


def number_text(c: Column) -> Column:
    """A cell prepared for number parsing: missing tokens -> NULL, edges trimmed."""
    return strip_space(null_if_missing(c))


def to_number(c: Column) -> Column:
    """Cell -> double; anything but a plain decimal number gives NULL.

    Counters are mostly missing or one digit, which needs no parsing; of the
    others, only those that aren't plain numbers as they stand are trimmed.
    """
    digit = F.instr(F.lit("0123456789"), c) - 1
    plain = (c != "") & (F.translate(c, DECIMAL_CHARS, "") == "")
    parsed = F.when(plain, c.try_cast("double")).otherwise(parse_number(number_text(c)))
    return F.when(c.isNotNull(), F.when((F.octet_length(c) == 1) & (digit >= 0), digit.cast("double")).otherwise(parsed))


def parse_number(t: Column) -> Column:
    """Trimmed text -> double when it is a plain decimal number, else NULL."""
    return F.when(F.translate(t, DECIMAL_CHARS, "") == "", t.try_cast("double"))


def occurrence_number(c: Column) -> Column:
    """Occurrence number as bigint: exact for integers, truncated otherwise, 0 if missing."""
    return parse_occurrence_number(number_text(c))


def parse_occurrence_number(t: Column) -> Column:
    """Trimmed text -> occurrence number (see :func:`occurrence_number`)."""
    exact = F.when(t.rlike(SMALL_INTEGER), t.try_cast("bigint"))
    approx = parse_number(t).try_cast("bigint")
    return F.coalesce(exact, approx, F.lit(0).cast("bigint"))


def extract_road_number(c: Column) -> Column:
    """Integer value of the first run of ASCII digits, else NULL."""
    digits = F.regexp_extract(null_if_missing(c), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def python_round_hundredths(x: Column) -> Column:
    """Hundredths of ``x`` rounded as Python's ``round(x, 2)`` does.

    Python rounds the exact binary value of the double, sending exact ties
    to the even neighbour.  ``p = x * 100`` is itself rounded, so the
    rounding error ``e`` of that product is recovered with Dekker's
    error-free product (split ``x`` with 2**27 + 1).  Only when ``p`` lands
    exactly on a half does ``e`` decide the direction; otherwise ``rint``
    is already right.  The result is an integral double.
    """
    p = x * 100.0
    c = x * 134217729.0
    hi = c - (c - x)
    e = (hi * 100.0 - p) + (x - hi) * 100.0
    tie = (p - F.floor(p)) == 0.5
    return F.when(tie & (e != 0), p + F.signum(e) * 0.5).otherwise(F.rint(p))


def clean_km(c: Column, narrow: bool = True) -> Column:
    """Kilometre marker: decimal comma accepted, rounded to 2 places.

    With ``narrow=False`` the value keeps a wide decimal(38,2) type so
    that out-of-range markers can be counted before the value is stored
    as decimal(10,2); with ``narrow=True`` they become NULL.
    """
    return round_km(parse_number(F.translate(number_text(c), ",", ".")), narrow)


def round_km(x: Column, narrow: bool = True) -> Column:
    """A parsed km double rounded as Python does, as decimal(10,2) or decimal(38,2)."""
    hundredths = F.when(F.abs(x) < 1e30, python_round_hundredths(x))
    wide = (hundredths.try_cast("decimal(38,0)") / F.lit(100)).try_cast("decimal(38,2)")
    return wide.try_cast("decimal(10,2)") if narrow else wide
