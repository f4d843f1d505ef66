"""One row per key."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_ledgerline_rank"


def keep_greatest(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Keep, per key (NULL equal to NULL), the row greatest by ``by``.

    Columns of ``by`` are compared in order, each descending, and a NULL loses
    to any value; text compares by code point.  Rows tied on all of ``by`` are
    resolved by the remaining columns, so the result is deterministic.

    Planned as ``row_number() = 1``, which Spark turns into a
    ``WindowGroupLimit`` on both sides of the shuffle: before the exchange each
    task keeps one row per key, so a key holding a large share of all rows
    never reaches one task whole.
    """
    keys = list(keys)
    order = list(by) + [c for c in df.columns if c not in keys and c not in by]
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = df.withColumn(_RANK, F.row_number().over(window))
    return ranked.filter(F.col(_RANK) == 1).drop(_RANK)


def null_safe_match(keys: Sequence[str], right_prefix: str) -> Column:
    """Join condition: each key equals the prefixed key, NULL matching NULL."""
    return reduce(
        lambda a, b: a & b,
        [F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}")) for k in keys],
    )
