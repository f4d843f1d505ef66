"""Calendar attributes of an order date, independent of session locale and
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def date_key(day: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date, e.g. 20190801."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_label(day: Column) -> Column:
    """``Aug-2019`` style label."""
    abbreviation = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(day))
    return F.format_string("%s-%04d", abbreviation, F.year(day))


def year_month(day: Column) -> Column:
    """``201908`` style text; sorting it sorts months in time."""
    return F.format_string("%04d%02d", F.year(day), F.month(day))
