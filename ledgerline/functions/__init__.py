"""Column expressions: strict text parsing, cleaning rules, calendar
attributes and money arithmetic.  Each function maps Columns to a Column and
stays inside Spark's generated code."""

from ledgerline.functions.cleaning import clean_email, clean_name, name_part, item_part
from ledgerline.functions.dates import date_key, month_label, year_month
from ledgerline.functions.money import sales_amount
from ledgerline.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_decimal,
    parse_int,
    unreadable,
)
from ledgerline.functions.flags import flag_before

__all__ = [
    "blank_to_null",
    "clean_email",
    "clean_name",
    "date_key",
    "flag_before",
    "item_part",
    "month_label",
    "name_part",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "sales_amount",
    "unreadable",
    "year_month",
]
