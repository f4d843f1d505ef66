"""Bronze order lines: the text of landed CSV files, one row per data line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import blank_to_null, parse_date, parse_decimal, parse_int
from ledgerline.schemas import ORDER_FIELDS

_PARSERS = {
    "SalesOrderLineNumber": parse_int,
    "OrderDate": parse_date,
    "Quantity": parse_int,
    "UnitPrice": parse_decimal,
    "Tax": parse_decimal,
}

# Fields whose text must parse; a non-empty unreadable value marks a bad line.
TYPED_FIELDS = list(_PARSERS)


def typed_field(name: str, text=None):
    """The typed value of one order field; '' counts as NULL."""
    column = blank_to_null(F.col(name) if text is None else text)
    parser = _PARSERS.get(name)
    return (parser(column) if parser else column).alias(name)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Type the nine text fields; every other column is kept as it is.

    One output row per input row: nothing is dropped or merged, and an
    unreadable value becomes NULL.
    """
    others = [c for c in lines.columns if c not in ORDER_FIELDS]
    return lines.select(*others, *[typed_field(name) for name in ORDER_FIELDS])


def source_file_name() -> Column:
    """The base name of the file each row was read from, taken from the scan's
    file metadata, which holds it in the form of an address."""
    address = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(address)
