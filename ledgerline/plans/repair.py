"""Repair of a Silver table that holds business keys more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import rank_within
from ledgerline.operators.dedup import null_safe_match
from ledgerline.plans.pipeline import SILVER_TABLE
from ledgerline.plans.silver import WINNER_ORDER
from ledgerline.schemas import ORDER_KEY, SILVER_COLUMNS
from ledgerline.session import materialize
from ledgerline.sources.tables import TableStore

REMOVED_TABLE = "removed_silver_rows"


def repair_silver(store: TableStore) -> DataFrame:
    """Leave one stored Silver row per business key and return the table.

    The row written last stays, ties going by the order in which Silver
    chooses among lines; it takes the key's earliest ``CreatedTS``.  The other
    rows are set aside as ``removed_silver_rows`` before the new table is
    written.  Only rows of repeated keys are ordered, and no task needs to
    hold all rows of one key.
    """
    silver = store.read(SILVER_TABLE).select(*SILVER_COLUMNS)
    repeated = materialize(silver.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("n"), F.min("CreatedTS").alias("_created")).filter("n > 1"), "repeated-keys")
    keys = repeated.select(*[F.col(k).alias(f"_key_{k}") for k in ORDER_KEY], "_created")
    same = null_safe_match(ORDER_KEY, "_key_")
    order = [F.col(c).desc_nulls_last() for c in ["ModifiedTS", *WINNER_ORDER, "IsFlagged", "CreatedTS"]]
    ranked = materialize(rank_within(silver.join(keys, same).select(*SILVER_COLUMNS, "_created"), ORDER_KEY, order), "repeated-rows")
    store.write(REMOVED_TABLE, ranked.filter("rank > 1").select(*SILVER_COLUMNS))
    kept = ranked.filter("rank = 1").withColumn("CreatedTS", F.col("_created")).select(*SILVER_COLUMNS)
    return store.write(SILVER_TABLE, silver.join(keys, same, "left_anti").unionByName(kept))
