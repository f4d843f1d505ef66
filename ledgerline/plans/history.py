"""What order lines were at any time, from the landing batches alone.

Merging batch after batch leaves Silver with one state of a key per batch
that holds it.  Set side by side in one pass, these states are the history of
every key, without merging anything again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sales_amount, year_month
from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.operators import keep_greatest
from ledgerline.plans.silver import WINNER_ORDER, silver_rows
from ledgerline.schemas import ORDER_KEY

HISTORY_TABLE = "order_line_history"
#: The values whose change makes a new state; the file and audit times do not.
STATE = [c for c in WINNER_ORDER if c != "FileName"]
#: Totals of many sales.
REVENUE = "decimal(28,2)"


def batch_states(typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Each key's Silver values after each batch that holds it, with ``landed_at``,
    ``before`` (the ``STATE`` after the last such batch, NULL for the first) and
    ``changed`` (it is the first or differs from that).

    Every batch is reduced to one row per key before anything is ordered, so
    a key that fills many lines is cut down before it moves."""
    rows = silver_rows(typed, cutoff, F.col("landed_at")).withColumnRenamed("CreatedTS", "landed_at").drop("ModifiedTS")
    rows = keep_greatest(rows, [*ORDER_KEY, "landed_at"], WINNER_ORDER)
    before = F.lag(F.struct(*STATE)).over(Window.partitionBy(*ORDER_KEY).orderBy("landed_at"))
    return rows.withColumn("before", before).withColumn("changed", ~F.struct(*STATE).eqNullSafe(F.col("before")))


def order_line_history(typed: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per state that a key has had: key, ``STATE``, ``FileName``, ``valid_from`` and ``valid_to`` (NULL for the last)."""
    opened = batch_states(typed, cutoff).filter("changed")
    until = F.lead("landed_at").over(Window.partitionBy(*ORDER_KEY).orderBy("landed_at"))
    return opened.select(*ORDER_KEY, *STATE, "FileName", F.col("landed_at").alias("valid_from"), until.alias("valid_to"))


def silver_as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The order lines as they stood right after the batches landed until ``when``."""
    time = F.lit(when)
    return history.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop("valid_from", "valid_to")


def closing_times(months: DataFrame, batches: DataFrame) -> DataFrame:
    """``yyyymm`` and ``closed_at``, the first of ``batches`` (``landed_at``) landed when the month was over (UTC).

    Both tables have a row per month or batch, not per sale, so one task orders them."""
    start = F.try_make_timestamp(F.col("next").substr(1, 4).cast("int"), F.col("next").substr(5, 2).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    following = year_month(F.add_months(F.to_date("yyyymm", "yyyyMM"), 1))
    ends = months.withColumn("next", following).select(start.alias("at"), "yyyymm", F.lit(None).cast("timestamp").alias("landed_at"))
    marks = ends.unionByName(batches.select(F.col("landed_at").alias("at"), F.lit(None).cast("string").alias("yyyymm"), "landed_at"))
    onward = Window.orderBy(F.col("at").asc_nulls_last(), F.col("yyyymm").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return marks.withColumn("closed_at", F.first("landed_at", ignorenulls=True).over(onward)).filter("yyyymm is not null").select("yyyymm", "closed_at")


def revenue_restatements(history: DataFrame, batches: DataFrame) -> DataFrame:
    """How each month's revenue moved after it was first reported.

    ``reported`` is the revenue right after ``closed_at``, ``late`` the part
    of the ``current`` one from keys that came later, and ``corrected`` the
    rest of the difference."""
    amount = sales_amount(F.col("Quantity"), F.col("UnitPrice"), F.col("Tax"))
    first = F.min("valid_from").over(Window.partitionBy(*ORDER_KEY))
    states = history.select(year_month(F.col("OrderDate")).alias("yyyymm"), amount.alias("amount"), "valid_from", "valid_to", first.alias("first_seen"))
    per_month = closing_times(history.filter("valid_to is null and OrderDate is not null").select(year_month(F.col("OrderDate")).alias("yyyymm")).distinct(), batches)
    # At most one row per calendar month.
    joined = states.join(F.broadcast(per_month), "yyyymm")

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("amount"))), F.lit(0)).cast(REVENUE)

    sums = joined.groupBy("yyyymm", "closed_at").agg(
        total("valid_from <= closed_at and (valid_to is null or valid_to > closed_at)").alias("reported"),
        total("valid_to is null and first_seen > closed_at").alias("late"),
        total("valid_to is null").alias("current"),
    )
    closed = F.col("closed_at").isNotNull()
    corrected = (F.col("current") - F.col("reported") - F.col("late")).cast(REVENUE)
    return sums.select("yyyymm", "closed_at", *[F.when(closed, c).alias(n) for n, c in (("reported", F.col("reported")), ("late", F.col("late")), ("corrected", corrected))], "current")
