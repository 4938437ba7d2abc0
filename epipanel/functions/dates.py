"""Date parsing and labelling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything that is not a real day gives NULL.

    Strict loads count the NULLs this produces from non-NULL text and refuse
    the load (see :func:`epipanel.operators.cleaning.parse_dates`).
    """
    text = _col(c).cast("string")
    # Text of exactly this shape is cast, which is faster than reading it by a pattern.
    shaped = (
        (F.length(text) == 10) & text.between("0001", ":") & F.substring(text, -1, 1).between("0", "9")
        & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    )
    return F.when(shaped, text.try_cast("date")).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


def parse_yyyymmdd(c: Column | str) -> Column:
    """Integer ``YYYYMMDD`` to a date; an impossible day such as 20200931 gives NULL."""
    value = _col(c).cast("long")
    text = F.lpad(value.cast("string"), 8, "0")
    return F.when(value.between(0, 99999999), F.try_to_date(text, "yyyyMMdd"))


def year_month(c: Column | str) -> Column:
    """Month label ``yyyy-MM`` of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def day_name(c: Column | str) -> Column:
    """English weekday name of a date."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(c: Column | str) -> Column:
    """True on Saturdays and Sundays (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(c)).isin(1, 7)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))
