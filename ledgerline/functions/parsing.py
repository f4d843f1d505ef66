"""Strict parsing of order-line text into typed values.

Spark's casts are lenient: they trim whitespace and round extra decimals.  An
order file is only trusted when a field is written exactly in the expected
form, so each parser first checks the text against an anchored pattern and
only then casts.  Anything else becomes NULL, under ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# Anchored with \A and \z so that a trailing newline never matches.
INT_TEXT = r"\A[+-]?[0-9]+\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]{1,4})?\z"


def blank_to_null(text: Column) -> Column:
    """An empty field is a missing value, as in a CSV file."""
    return F.nullif(text, F.lit(""))


def parse_int(text: Column) -> Column:
    """Optional sign and ASCII digits within the int range; else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day; else NULL."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Optional sign, digits and up to four decimals as decimal(18,4)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def unreadable(text: Column, typed: Column) -> Column:
    """True when a field holds text (not NULL, not empty) that did not parse."""
    return F.coalesce(text.isNotNull() & (text != "") & typed.isNull(), F.lit(False))
