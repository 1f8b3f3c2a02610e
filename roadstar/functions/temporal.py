"""Date and time-of-day cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar import schema

# No missing-value token has one of these shapes.
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def clean_date(c: Column) -> Column:
    """``d/m/yyyy`` text -> date; any other shape or an impossible date -> NULL.

    Validity is checked arithmetically before ``make_date`` runs, so no
    parser leniency (spaces, two-digit years, ISO text) slips through.
    """
    day = F.substring_index(c, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1).try_cast("int")
    year = F.substring_index(c, "/", -1).try_cast("int")
    valid = (
        c.rlike(_DATE)
        & (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return F.when(valid, F.make_date(year, month, day))


def clean_time(c: Column) -> Column:
    """``h:m:s`` text (1-2 digits each) -> ``HH:mm:ss``; out of range -> NULL."""
    h = F.substring_index(c, ":", 1)
    m = F.substring_index(F.substring_index(c, ":", 2), ":", -1)
    s = F.substring_index(c, ":", -1)
    valid = (
        c.rlike(_TIME)
        & (h.try_cast("int") <= 23)
        & (m.try_cast("int") <= 59)
        & (s.try_cast("int") <= 59)
    )
    return F.when(valid, F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0")))


def weekday_name(d: Column) -> Column:
    """Portuguese weekday name of a date (``weekday`` counts Monday as 0)."""
    names = F.array(*[F.lit(n) for n in schema.WEEKDAYS])
    return F.element_at(names, F.weekday(d) + 1)
