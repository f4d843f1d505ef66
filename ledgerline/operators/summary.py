"""Counts, previews and top rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import keep_greatest


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row, ``distinct_values``: distinct values of ``col``, NULL counted
    as one value (unlike ``count(DISTINCT ...)``)."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


def latest_rows(df: DataFrame, col: str, n: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``n`` rows latest by ``col`` (NULL last), ties broken by
    ``tiebreak`` ascending (NULL last), with ``rank`` 1..n first.

    Planned as a top-k: each task keeps its best ``n`` rows, so only
    ``n`` rows per task reach the final sort.
    """
    order: list[Column] = [F.col(col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def unique_on(df: DataFrame, key: str) -> DataFrame:
    """Rows with a non-NULL ``key``, one per key value.

    Dimension lookups go through this so that a repeated dimension row can
    never repeat a fact row in a join.
    """
    return keep_greatest(df.filter(F.col(key).isNotNull()), [key], [c for c in df.columns if c != key])


def splittable(lookup: DataFrame) -> DataFrame:
    """A grouped ``lookup``, evened out so that a join shuffles it by itself.

    Spark splits a hot key of a sort-merge join only where both sides come
    straight from the join's own shuffle; a grouping in between prevents it.
    """
    return lookup.hint("rebalance")
