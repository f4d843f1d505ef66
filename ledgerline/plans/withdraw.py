"""Undoing the load of deliveries that turned out bad.

The lines that stay tell what Silver must hold instead, so only the keys that
the withdrawn files held are worked out again.  In a store with buckets, the
files of buckets without such a key stay in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.operators import replace_keys
from ledgerline.operators.dedup import null_safe_match
from ledgerline.plans import gold, pipeline
from ledgerline.plans.silver import batch_versions
from ledgerline.schemas import ORDER_KEY, SILVER_COLUMNS
from ledgerline.session import materialize
from ledgerline.sources.tables import TableStore

_KEY = "_key_"


def withdraw_deliveries(store: TableStore, typed: DataFrame, deliveries: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Take ``deliveries`` (``file_name``, ``landed_at``) out of the stored Silver and star.

    ``typed`` holds the Bronze lines of all landing batches that Silver was
    merged from.  The deliveries are noted first, so no later run loads them
    again, and a run that stops midway can be repeated.  Returns a row per
    affected key with its Silver row afterwards and an ``action``:

    * ``deleted``: no other delivery holds the key (no Silver row);
    * ``kept``: a later delivery had already replaced the withdrawn line;
    * ``restored``: the latest earlier line is back.
    """
    deliveries = materialize(deliveries.select(*pipeline.DELIVERY).distinct(), "withdrawn")
    store.append(pipeline.WITHDRAWN_TABLE, deliveries)
    # Of the withdrawn lines, the latest in merge order: by landing time, then by file.
    latest = F.max(F.struct("landed_at", "file_name")).alias("_latest")
    gone = materialize(typed.join(deliveries, pipeline.DELIVERY, "left_semi").groupBy(*ORDER_KEY).agg(latest), "withdrawn-keys")
    keys = gone.select(*[F.col(k).alias(_KEY + k) for k in ORDER_KEY], "_latest")
    left = pipeline.accepted_lines(store, typed).join(keys, null_safe_match(ORDER_KEY, _KEY), "left_semi")
    rows = materialize(batch_versions(left, cutoff), "remaining-rows")

    store.merge(pipeline.SILVER_TABLE, gone, lambda stored, _: replace_keys(stored, rows, ORDER_KEY, replaced=gone))
    if store.exists(pipeline.FACT_TABLE):
        dates = pipeline.load_date_dimension(store, rows)
        customers = pipeline.load_customer_dimension(store, rows)
        products = pipeline.load_product_dimension(store, rows)
        sales = materialize(gold.build_fact(rows, customers, products, dates), "remaining-sales")
        store.merge(pipeline.FACT_TABLE, gone, lambda stored, _: replace_keys(stored, sales, ORDER_KEY, replaced=gone))

    later = F.struct(F.col("ModifiedTS").alias("landed_at"), F.col("FileName").alias("file_name")) > F.col("_latest")
    action = F.when(F.col("ModifiedTS").isNull(), "deleted").when(later, "kept").otherwise("restored")
    values = [c for c in SILVER_COLUMNS if c not in ORDER_KEY]
    joined = keys.join(rows, null_safe_match(ORDER_KEY, _KEY), "left")
    return joined.select(*[F.col(_KEY + k).alias(k) for k in ORDER_KEY], action.alias("action"), *values)
