"""Audit flags on order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF = dt.date(2019, 8, 1)


def flag_before(day: Column, cutoff: dt.date = DEFAULT_CUTOFF) -> Column:
    """True when the date is strictly before ``cutoff``; a NULL date gives False."""
    return F.coalesce(day < F.lit(cutoff), F.lit(False))
