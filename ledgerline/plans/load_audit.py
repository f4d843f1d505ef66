"""What each landing batch did to Silver.

The states that the batches leave of each key tell which keys a batch
inserted, updated or really changed, without merging anything again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.plans.history import batch_states
from ledgerline.sources.tables import TableStore

AUDIT_TABLE = "silver_load_audit"
COUNTS = ["bronze_lines", "batch_keys", "inserted", "updated", "changed", "silver_rows"]


def load_history(typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per ``landed_at`` of the typed Bronze lines, with its ``COUNTS``.

    ``changed`` keys are updated ones whose values, not counting the file and
    audit times, differ from those of the last batch that held them.
    ``silver_rows`` is the size of Silver after the batch.
    """
    first = F.col("before").isNull()
    keys = batch_states(typed, cutoff).groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("batch_keys"),
        F.count_if(first).alias("inserted"),
        F.count_if(~first).alias("updated"),
        F.count_if(~first & F.col("changed")).alias("changed"),
    )
    lines = typed.groupBy("landed_at").agg(F.count(F.lit(1)).alias("bronze_lines"))
    # One row per batch from here on.
    size = F.sum("inserted").over(Window.orderBy("landed_at"))
    return lines.join(keys, "landed_at").withColumn("silver_rows", size).select("landed_at", *[F.col(c).cast("long") for c in COUNTS])


def append_load_audit(store: TableStore, typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Append the batches that the stored audit table lacks; returns the table."""
    history = load_history(typed, cutoff)
    if store.exists(AUDIT_TABLE):
        history = history.join(store.read(AUDIT_TABLE), "landed_at", "left_anti")
    return store.append(AUDIT_TABLE, history)
