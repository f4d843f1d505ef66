"""Silver: typed, cleaned, flagged and audited order lines, one per key."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_email, clean_name, flag_before
from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.operators import keep_greatest, merge_into, merge_newest
from ledgerline.operators.dedup import null_safe_match
from ledgerline.schemas import ORDER_FIELDS, ORDER_KEY, SILVER, SILVER_COLUMNS

# Which copy of a business key wins: greatest by these columns, compared in
# order, each descending with NULL losing.  The latest file comes first.
WINNER_ORDER = ["FileName", "OrderDate", "CustomerName", "Email", "Item", "Quantity", "UnitPrice", "Tax"]

# A later load updates every Silver column except the creation time.
MERGE_UPDATE = [c for c in SILVER_COLUMNS if c not in ORDER_KEY and c != "CreatedTS"]


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def silver_rows(
    typed: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | Column | None = None,
    file_col: str = "file_name",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Lineage, flag, audit times and cleaning of typed order lines, before
    deduplication.  ``run_ts`` defaults to the current time; columns named in
    ``extra`` are kept as they are."""
    stamp = F.current_timestamp() if run_ts is None else _ts(run_ts)
    return typed.select(
        *[
            clean_name(F.col(c)).alias(c)
            if c == "CustomerName"
            else clean_email(F.col(c)).alias(c)
            if c == "Email"
            else F.col(c)
            for c in ORDER_FIELDS
        ],
        F.col(file_col).alias("FileName"),
        flag_before(F.col("OrderDate"), cutoff).alias("IsFlagged"),
        stamp.alias("CreatedTS"),
        stamp.alias("ModifiedTS"),
        *extra,
    )


def silver_first_load(
    typed: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | Column | None = None,
    file_col: str = "file_name",
) -> DataFrame:
    """Silver rows of one load: cleaned lines, then one row per business key
    (NULL equal to NULL) chosen by ``WINNER_ORDER``."""
    return keep_greatest(silver_rows(typed, cutoff, run_ts, file_col), ORDER_KEY, WINNER_ORDER)


def merge_silver(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert deduplicated lines into an existing Silver table.

    Matched rows (NULL-safe key; a repeated target key updates every copy)
    take all source columns but keep ``CreatedTS``; new keys are inserted;
    nothing is deleted.
    """
    return merge_into(target.select(*SILVER_COLUMNS), source.select(*SILVER_COLUMNS), ORDER_KEY, MERGE_UPDATE)


def merge_lines(
    target: DataFrame,
    typed: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | Column | None = None,
) -> DataFrame:
    """``merge_silver`` of typed lines that are still to be deduplicated, for loads as large as the table."""
    return merge_newest(target.select(*SILVER_COLUMNS), silver_rows(typed, cutoff, run_ts), ORDER_KEY, WINNER_ORDER, MERGE_UPDATE)


def empty_silver(spark) -> DataFrame:
    return spark.createDataFrame([], SILVER)


# Landing batches -------------------------------------------------------------

_BATCH_WINNER = "_ledgerline_batch_winner"


def batch_versions(typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, batch_col: str = "landed_at") -> DataFrame:
    """Silver rows of any number of landing batches, merged in batch order.

    Merging batches one by one in ascending ``batch_col`` leaves, per key, the
    winning row of the latest batch holding the key, ``CreatedTS`` = the
    earliest such batch and ``ModifiedTS`` = the latest.  That result is
    computed here in one aggregation, so it does not depend on how many
    batches are merged per job.
    """
    return newest_versions(silver_rows(typed, cutoff, F.col(batch_col)))


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per key of Silver rows that carry the times of their batches:
    the winner of the latest batch, created when the earliest came.

    Rows that are such results themselves may be merged again in any order."""
    order = ["ModifiedTS"] + WINNER_ORDER
    rest = [c for c in SILVER_COLUMNS if c not in ORDER_KEY and c not in order and c != "CreatedTS"]
    return (
        rows.groupBy(*ORDER_KEY)
        .agg(
            F.max(F.struct(*order, *rest)).alias(_BATCH_WINNER),
            F.min("CreatedTS").alias("CreatedTS"),
        )
        .select(
            *ORDER_KEY,
            *[F.col(f"{_BATCH_WINNER}.{c}").alias(c) for c in order + rest],
            "CreatedTS",
        )
        .select(*SILVER_COLUMNS)
    )


def merge_batches(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge batch versions into Silver so that the order of arrival does not
    matter: a key takes the source row unless the stored row comes from a
    later batch, and keeps the earliest creation time of both."""
    prefix = "_src_"
    src = source.select(*[F.col(c).alias(prefix + c) for c in SILVER_COLUMNS]).withColumn("_hit", F.lit(True))
    joined = target.select(*SILVER_COLUMNS).join(src, null_safe_match(ORDER_KEY, prefix), "left")
    newer = F.col("_hit") & (F.col(prefix + "ModifiedTS") >= F.col("ModifiedTS"))

    def pick(c: str) -> Column:
        if c in ORDER_KEY:
            return F.col(c)
        if c == "CreatedTS":
            return F.when(F.col("_hit"), F.least(F.col(c), F.col(prefix + c))).otherwise(F.col(c)).alias(c)
        return F.when(newer, F.col(prefix + c)).otherwise(F.col(c)).alias(c)

    updated = joined.select(*[pick(c) for c in SILVER_COLUMNS])
    keys = target.select(*ORDER_KEY).distinct().select(*[F.col(k).alias(prefix + k) for k in ORDER_KEY])
    inserted = source.select(*SILVER_COLUMNS).join(keys, null_safe_match(ORDER_KEY, prefix), "left_anti")
    return updated.unionByName(inserted)


def batch_times(lines: DataFrame, after: dt.datetime | None = None, batch_col: str = "landed_at") -> list:
    """Distinct landing times still to merge, ascending (one per batch)."""
    pending = lines.select(batch_col).distinct()
    if after is not None:
        pending = pending.filter(F.col(batch_col) > F.lit(after))
    return [r[0] for r in pending.orderBy(batch_col).collect()]


def chunks(values: Sequence, size: int):
    for start in range(0, len(values), size):
        yield values[start : start + size]
