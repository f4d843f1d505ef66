"""Normalisation of customer and product text.

Only the ASCII space (U+0020) is trimmed; other whitespace, accents, case and
inner spaces of names are data and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "Unknown"
UNKNOWN_EMAIL = "unknown@unknown.com"
SPACE = " "


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE))


def clean_name(text: Column, default: str = UNKNOWN_NAME) -> Column:
    """Trim spaces; a NULL or empty result becomes ``default``."""
    return F.coalesce(F.nullif(_strip(text), F.lit("")), F.lit(default))


def clean_email(text: Column, default: str = UNKNOWN_EMAIL) -> Column:
    """Trim spaces and lower-case; only NULL becomes ``default``.

    A blank address therefore cleans to the empty string.
    """
    return F.coalesce(F.lower(_strip(text)), F.lit(default))


def name_part(name: Column, index: int) -> Column:
    """The ``index``-th (0-based) piece of a name split at every space.

    NULL when the name has fewer pieces; '' between two adjacent spaces.
    """
    return F.get(F.split(name, SPACE), index)


def item_part(item: Column, index: int) -> Column:
    """The ``index``-th comma-separated piece of an item text, space-trimmed."""
    return _strip(F.get(F.split(item, ","), index))
