"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

_POS = "_ledgerline_pos"
_PART = "_ledgerline_part"
_GROUP = "_ledgerline_group_"
# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group ``by`` 1, 2, ... in ``order``, which must identify them.

    Equals ``row_number`` over a window, but no task needs to hold a group:
    rows are sorted over ranges and written once in that layout, and each
    partition continues the count of the partitions before it.  One row per
    partition and group that it touches is enough to know where.
    """
    by = list(by)
    placed = df.orderBy(*by, *order).withColumn(_POS, F.monotonically_increasing_id())
    placed = materialize(placed, "ranks").withColumn(_PART, F.shiftright(_POS, _PARTITION_SHIFT))
    counts = placed.groupBy(_PART, *by).agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first"))
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0)) - 1
    starts = counts.select(F.col(_PART).alias(f"{_GROUP}part"), *[F.col(c).alias(f"{_GROUP}{c}") for c in by], start.alias(f"{_GROUP}start"))
    same = F.col(_PART) == F.col(f"{_GROUP}part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"{_GROUP}{c}"))
    ranked = placed.join(starts, same).withColumn(rank_col, F.col(_POS) - F.col(f"{_GROUP}start"))
    return ranked.select(*df.columns, rank_col)
