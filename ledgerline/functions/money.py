"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import AMOUNT


def sales_amount(quantity: Column, unit_price: Column, tax: Column) -> Column:
    """Tax-inclusive line amount: quantity x unit price + tax, rounded half
    away from zero to cents.  NULL when any input is NULL or the amount does
    not fit decimal(18,2)."""
    exact = quantity.cast("decimal(10,0)") * unit_price + tax
    return F.round(exact, 2).try_cast(AMOUNT)
