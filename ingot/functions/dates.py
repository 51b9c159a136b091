"""Date rules as column expressions.

Invalid input becomes NULL rather than failing the job: ``try_to_date`` rejects impossible
calendar dates (month 13, 30 February) that pass a plain shape check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ingot.functions.text import col


def _int_date_parts(value: Column) -> tuple[Column, Column, Column]:
    """(first day of the month, day, shape check) of a ``yyyyMMdd`` integer.

    Year and month are clamped into range before ``make_date`` so it never fails; the shape
    check rejects values whose real month or day are out of range.
    """
    year = (value / 10000).cast("int")
    month = (value / 100).cast("int") % 100
    day = value % 100
    first = F.make_date(
        F.greatest(F.least(year, F.lit(9999)), F.lit(1)),
        F.greatest(F.least(month, F.lit(12)), F.lit(1)),
        F.lit(1),
    )
    shaped = (value >= 10000000) & (value <= 99999999) & (month >= 1) & (month <= 12) & (day >= 1)
    return first, day, shaped


def is_int_date(c: str | Column) -> Column:
    """True when the ``yyyyMMdd`` integer is a real calendar date (NULL for NULL input)."""
    first, day, shaped = _int_date_parts(col(c))
    return shaped & (day <= F.dayofmonth(F.last_day(first)))


def int_date(c: str | Column) -> Column:
    """Date from a ``yyyyMMdd`` integer; NULL when NULL, at most 0, not 8 digits or not a date.

    Computed arithmetically (year, month and day by integer division, the day checked against
    the month's length), which stays a small expression in generated code and is several
    times faster than parsing text with a date formatter.
    """
    first, day, shaped = _int_date_parts(col(c))
    return F.when(shaped & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def is_bad_int_date(c: str | Column) -> Column:
    """True for integers that cannot be dates by shape: at most 0 or not eight characters long."""
    value = col(c)
    return (value <= 0) | (F.length(value.cast("string")) != 8)


def mdy_text_date(c: str | Column) -> Column:
    """Date from ``M/D/YYYY`` text (one- or two-digit month and day); NULL when unreadable."""
    value = col(c)
    shaped = value.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(value, "M/d/yyyy"))


def as_date_literal(value: dt.date | str | None) -> Column:
    """A date literal; ``None`` means today's date in the session time zone."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_literal(value: dt.datetime) -> Column:
    """A time-zone-free timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def null_after(c: str | Column, as_of: dt.date | str | None = None) -> Column:
    """The date, or NULL when it is later than ``as_of`` (default today); old dates stay."""
    value = col(c)
    return F.when(value > as_date_literal(as_of), F.lit(None)).otherwise(value)
