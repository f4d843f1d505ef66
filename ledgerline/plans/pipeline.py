"""The load pipeline: Bronze lines -> Silver -> Gold, stored in a
:class:`~ledgerline.sources.tables.TableStore`.

Every table write is create-or-merge, so a load can be repeated: a rerun of
the same input changes only ``ModifiedTS``.  The dimensions are stored before
the fact and the fact is built from the *stored* dimensions, so a run that
stops midway never leaves a fact key without its dimension row, and the next
run completes the store.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.plans import gold
from ledgerline.plans.silver import (
    batch_times,
    batch_versions,
    chunks,
    empty_silver,
    merge_batches,
    merge_lines,
    newest_versions,
    silver_first_load,
)
from ledgerline.plans.star import Star
from ledgerline.schemas import CUSTOMER_TABLE, DATE_TABLE, FACT_TABLE, PRODUCT_TABLE, SILVER_COLUMNS
from ledgerline.session import small_scans, work_area
from ledgerline.sources.layers import LayeredStore
from ledgerline.sources.tables import TableStore

SILVER_TABLE = "silver_orders"
QUARANTINE_TABLE = "quarantined_order_lines"
GOLD_TABLES = [DATE_TABLE, CUSTOMER_TABLE, PRODUCT_TABLE, FACT_TABLE]
REPLAY_LOG = "silver_replay_log"
BRONZE_TABLE = "bronze_lines"
WITHDRAWN_TABLE = "withdrawn_deliveries"
#: What tells one delivery of a file from another; a corrected file may come under the same name.
DELIVERY = ["file_name", "landed_at"]


def seed(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Store tables left by earlier runs as the starting state."""
    for name, df in tables.items():
        store.write(name, df)


def accepted_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """``lines`` without those of deliveries that were withdrawn from ``store``.

    Lines without a landing time are told apart by their file name alone."""
    if not store.exists(WITHDRAWN_TABLE):
        return lines
    known = [c for c in DELIVERY if c in lines.columns]
    return lines.join(store.read(WITHDRAWN_TABLE).select(*known).distinct(), known, "left_anti")


def load_silver(store: TableStore, typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, run_ts: dt.datetime | None = None) -> DataFrame:
    """Create Silver from the typed lines, or upsert them into it."""
    lines = accepted_lines(store, typed)
    with small_scans(store.spark):
        if store.exists(SILVER_TABLE):
            merged = merge_lines(store.read(SILVER_TABLE), lines, cutoff, run_ts)
        else:
            merged = silver_first_load(lines, cutoff, run_ts).select(*SILVER_COLUMNS)
        return store.write(SILVER_TABLE, merged)


def load_valid_lines(store: TableStore, raw: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the good Bronze lines into Silver and store the others in full,
    with their problems, as ``quarantined_order_lines``; returns those.

    Every line goes one way or the other, so a rejected line never hides a
    valid copy of its key."""
    from ledgerline.plans.quality import with_problems
    from ledgerline.sources.bronze import parse_order_lines

    checked = with_problems(raw)
    rejected = store.write(QUARANTINE_TABLE, checked.filter("size(problems) > 0"))
    load_silver(store, parse_order_lines(checked.filter("size(problems) = 0").drop("problems")), cutoff, run_ts)
    return rejected


def load_date_dimension(store: TableStore, silver: DataFrame) -> DataFrame:
    """Merge observed dates into ``dimdate_gold``, adding ``DateKey`` to an
    older table in place first."""
    existing = None
    if store.exists(DATE_TABLE):
        existing = store.add_missing_columns(DATE_TABLE, gold.DATE_KEY_FIELD)
    return store.write(DATE_TABLE, gold.build_date_dimension(silver, existing))


def load_customer_dimension(store: TableStore, silver: DataFrame) -> DataFrame:
    """Insert new name + e-mail pairs; existing rows are never updated."""
    existing = store.read(CUSTOMER_TABLE) if store.exists(CUSTOMER_TABLE) else None
    return store.write(CUSTOMER_TABLE, gold.build_customer_dimension(silver, existing))


def load_product_dimension(store: TableStore, silver: DataFrame) -> DataFrame:
    """Insert new item texts; existing rows are never updated."""
    existing = store.read(PRODUCT_TABLE) if store.exists(PRODUCT_TABLE) else None
    return store.write(PRODUCT_TABLE, gold.build_product_dimension(silver, existing))


def load_fact(store: TableStore, silver: DataFrame) -> DataFrame:
    """Build the fact from Silver and the stored dimensions, then create
    ``factsales_gold`` or upsert it on the order key."""
    fact = gold.build_fact(silver, store.read(CUSTOMER_TABLE), store.read(PRODUCT_TABLE), store.read(DATE_TABLE))
    if store.exists(FACT_TABLE):
        existing = store.add_missing_columns(FACT_TABLE, gold.DATE_KEY_FIELD)
        return store.write(FACT_TABLE, gold.merge_fact(existing, fact))
    return store.write(FACT_TABLE, fact)


def load_gold(store: TableStore, silver: DataFrame) -> Star:
    """Dimensions first, then the fact."""
    dates = load_date_dimension(store, silver)
    customers = load_customer_dimension(store, silver)
    products = load_product_dimension(store, silver)
    fact = load_fact(store, silver)
    return Star(fact=fact, customer=customers, product=products, date=dates)


def run_load(store: TableStore, typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, run_ts: dt.datetime | None = None) -> Star:
    """One load: typed Bronze lines into Silver, then all of Silver into the
    stored star.  Safe to rerun with the same input."""
    silver = load_silver(store, typed, cutoff, run_ts)
    return load_gold(store, silver)


class CheckFailed(RuntimeError):
    """A data-quality check failed before the next layer was written."""


def _require_empty(df: DataFrame, what: str) -> None:
    if df.limit(1).count():
        raise CheckFailed(what)


def run_pipeline(
    spark,
    csv_glob: str,
    store: TableStore,
    cutoff: dt.date = DEFAULT_CUTOFF,
    run_ts: dt.datetime | None = None,
    header: bool = True,
    strict: bool = False,
) -> Star:
    """Bronze CSV files -> Silver -> Gold in one call; safe to rerun.

    With ``strict``, checks run before the next layer is written: Silver
    must hold each key once, and after the dimensions are stored every
    non-NULL fact key must find its dimension row before the fact is
    written.  A failed check raises :class:`CheckFailed`.
    """
    from ledgerline.plans import quality
    from ledgerline.sources.archives import read_orders_csv
    from ledgerline.sources.bronze import parse_order_lines

    typed = parse_order_lines(read_orders_csv(spark, csv_glob, header))
    silver = load_silver(store, typed, cutoff, run_ts)
    if strict:
        _require_empty(quality.duplicate_keys(silver), "silver_orders holds a business key twice")
    dates = load_date_dimension(store, silver)
    customers = load_customer_dimension(store, silver)
    products = load_product_dimension(store, silver)
    if strict:
        staged = gold.build_fact(silver, customers, products, dates)
        orphans = quality.orphan_keys(Star(staged, customers, products, dates)).filter("unmatched > 0")
        _require_empty(orphans, "a fact key points to no dimension row")
    fact = load_fact(store, silver)
    return Star(fact=fact, customer=customers, product=products, date=dates)


# Replaying landing batches ----------------------------------------------------------


def batch_store(spark: SparkSession, root: str, database: str) -> LayeredStore:
    """A store whose Silver takes landing batches in layers, so that a batch costs by its own size."""
    return LayeredStore(spark, root, database, folds={SILVER_TABLE: newest_versions})


def merge_batch_rows(store: TableStore, typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Merge typed lines of one or more landing batches into stored Silver,
    each batch stamped with its own ``landed_at``."""
    source = batch_versions(accepted_lines(store, typed), cutoff)
    if isinstance(store, LayeredStore):
        return store.add_layer(SILVER_TABLE, source)
    target = store.read(SILVER_TABLE) if store.exists(SILVER_TABLE) else empty_silver(store.spark)
    return store.write(SILVER_TABLE, merge_batches(target, source))


def merged_silver(store: TableStore) -> DataFrame:
    """Silver after the last batch, as one complete table."""
    if not store.exists(SILVER_TABLE):
        return empty_silver(store.spark)
    return store.compact(SILVER_TABLE) if isinstance(store, LayeredStore) else store.read(SILVER_TABLE)


def _in_batches(typed: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """The lines of the batches ``times``, stored by batch, so that reading one does not read the others."""
    lines = typed.filter(F.col("landed_at").between(F.lit(times[0]), F.lit(times[-1]))).withColumn("batch", F.unix_micros("landed_at"))
    path = f"{work_area(typed.sparkSession, 'batches')}/data"
    lines.hint("rebalance", F.col("batch")).write.partitionBy("batch").parquet(path)
    return typed.sparkSession.read.schema(lines.schema).parquet(path)


def replayed_until(store: TableStore) -> dt.datetime | None:
    """The last landing time already merged, from the replay log."""
    if not store.exists(REPLAY_LOG):
        return None
    return store.read(REPLAY_LOG).agg({"landed_at": "max"}).first()[0]


def replay_batches(
    store: TableStore,
    typed: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    batches_per_run: int = 1,
) -> DataFrame:
    """Merge the landing batches into Silver in ascending ``landed_at``,
    storing Silver after each run of ``batches_per_run`` batches and logging
    the last merged landing time, so that a stopped replay resumes after it.
    Only the list of batch times reaches the driver."""
    spark = store.spark
    times = batch_times(typed, replayed_until(store))
    lines = _in_batches(typed, times) if times else typed
    for group in chunks(times, batches_per_run):
        batch = lines.filter(F.col("batch").isin([F.unix_micros(F.lit(landed_at)) for landed_at in group])).drop("batch")
        merge_batch_rows(store, batch, cutoff)
        log = spark.createDataFrame([(max(group), len(group))], "landed_at timestamp, batches int")
        store.append(REPLAY_LOG, log)
    return merged_silver(store)
