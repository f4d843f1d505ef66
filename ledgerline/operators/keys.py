"""Surrogate keys: dense, reproducible and independent of partitioning."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.merge import new_members
from ledgerline.session import materialize

_POS = "_ledgerline_pos"
_PART = "_ledgerline_part"
_OFFSET = "_ledgerline_offset"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def max_key(df: DataFrame, id_col: str) -> DataFrame:
    """One row, ``max_key``: the highest key, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("max_key"))


def max_key_value(df: DataFrame, id_col: str) -> int:
    """The highest key as a number (one scalar reaches the driver)."""
    return int(max_key(df, id_col).first()[0])


def assign_keys(df: DataFrame, order_by: Sequence[str], id_col: str, start: int | DataFrame = 0) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``start`` is a number or a one-row ``max_key`` result.  ``order_by``
    must identify rows.  A global ``row_number`` would run in a
    single task, so instead the rows are range-partitioned and sorted by the
    key, each row records its partition and position, and that layout is
    fixed by writing the rows once to the shared checkpoint folder.  The
    per-partition counts (one number per partition) give each partition's
    starting offset, joined back as a broadcast table of one row per
    partition.  The numbering equals the global rank whatever the partition
    boundaries.
    """
    positioned = materialize(
        df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).withColumn(_POS, F.monotonically_increasing_id()),
        "keys",
    )
    part = F.shiftright(F.col(_POS), _PARTITION_SHIFT)
    counts = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    if isinstance(start, DataFrame):
        # The base key arrives as one extra row (partition -1) of the same
        # small result, so no separate job is needed for it.
        counts = counts.unionByName(start.select(F.lit(-1).cast("long").alias(_PART), F.col("max_key").alias("_n")))
    # One (partition, count) pair per partition reaches the driver; the
    # running totals become each partition's starting offset.
    rows = sorted(counts.collect(), key=lambda r: r[_PART])
    if rows and rows[0][_PART] == -1:
        start, rows = rows[0]["_n"], rows[1:]
    offsets, running = [], 0
    for row in rows:
        offsets.append((row[_PART], running))
        running += row["_n"]
    table = df.sparkSession.createDataFrame(offsets, f"{_PART} long, {_OFFSET} long")
    local = F.col(_POS) - F.shiftleft(F.col(_PART), _PARTITION_SHIFT)
    return (
        positioned.withColumn(_PART, part)
        .join(F.broadcast(table), _PART)
        .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + local + 1).cast("long"))
        .drop(_POS, _PART, _OFFSET)
    )


def extend_dimension(
    existing: DataFrame,
    stage: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    derive=None,
) -> DataFrame:
    """Existing members keep their keys; unseen members get keys above the
    current maximum, numbered in natural-key order.

    ``derive`` adds the dimension's descriptive columns to the new members.
    Returns the whole dimension in the existing table's column order.
    """
    fresh = new_members(stage, existing, natural_key)
    keyed = assign_keys(fresh, natural_key, id_col, start=max_key(existing, id_col))
    if derive is not None:
        keyed = derive(keyed)
    return existing.unionByName(keyed.select(*existing.columns))
