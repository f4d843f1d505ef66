"""Forgetting a customer: the sales stay, the name and e-mail go.

Logs and event histories show the constants of a query, so a customer is only
ever compared by digest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_email, clean_name
from ledgerline.functions.cleaning import UNKNOWN_EMAIL, UNKNOWN_NAME
from ledgerline.plans import gold, history, pipeline, repair
from ledgerline.schemas import CUSTOMER_TABLE, DIM_CUSTOMER_COLUMNS, FACT_TABLE, ORDER_KEY
from ledgerline.session import materialize
from ledgerline.sources.tables import TableStore

#: Tables that hold names and e-mails with each order line, the rawest first.
LINE_TABLES = [pipeline.BRONZE_TABLE, pipeline.QUARANTINE_TABLE, pipeline.SILVER_TABLE, repair.REMOVED_TABLE, history.HISTORY_TABLE]


def _is(column: Column, value: str) -> Column:
    return F.sha2(column.cast("binary"), 256) == hashlib.sha256(value.encode()).hexdigest()


def belongs_to(name: str, email: str) -> Column:
    """Whether a row's ``CustomerName`` and ``Email`` are this customer's.

    They are if the e-mail is the same, or if the row has none and the name is
    the same in any letter case.  Fields may be raw or cleaned."""
    row_name, row_email = clean_name(F.col("CustomerName")), clean_email(F.col("Email"))
    email = email.strip(" ").lower()
    same = _is(F.lower(row_name), name.strip(" ").lower()) & row_email.isin("", UNKNOWN_EMAIL)
    if email not in ("", UNKNOWN_EMAIL):
        same = same | _is(row_email, email)
    return same & ~((row_name == UNKNOWN_NAME) & (row_email == UNKNOWN_EMAIL))


def _unknown_member(store: TableStore) -> int:
    """Key of the customer that stands for unknown ones, added where the dimension lacks it."""
    customers = store.read(CUSTOMER_TABLE).select(*DIM_CUSTOMER_COLUMNS)
    unknown = (F.col("CustomerName") == UNKNOWN_NAME) & (F.col("Email") == UNKNOWN_EMAIL)
    found, highest = customers.agg(F.min(F.when(unknown, F.col("CustomerID"))), F.max("CustomerID")).first()
    if found is not None:
        return found
    pair = store.spark.createDataFrame([(UNKNOWN_NAME, UNKNOWN_EMAIL, highest + 1)], "CustomerName string, Email string, CustomerID long")
    store.write(CUSTOMER_TABLE, customers.unionByName(gold.customer_attributes(pair)))
    return highest + 1


def forget_customer(store: TableStore, name: str, email: str) -> None:
    """Erase a customer from every stored layer; their sales go to the unknown customer.

    Stored lines are made anonymous first and the customer's own rows are
    removed last, so a run that stops midway can be repeated.  Doing it twice
    changes nothing.  In a store with buckets, only buckets with a row of the
    customer are written again, of Silver and of the fact.

    Earlier versions of the tables still hold the customer.  The folders that
    ``store.superseded(table)`` lists have to be deleted, as have delivered
    files and working files in the checkpoint folder.
    """
    theirs = belongs_to(name, email)
    for table in filter(store.exists, LINE_TABLES):
        lines = store.read(table)
        concerned = lines.filter(theirs)
        if not concerned.isEmpty():
            unknown = {"CustomerName": UNKNOWN_NAME, "Email": UNKNOWN_EMAIL}
            store.merge(table, concerned, lambda stored, _: stored.select(*[F.when(theirs, F.lit(unknown[c])).otherwise(F.col(c)).alias(c) if c in unknown else F.col(c) for c in stored.columns]))
    ids = materialize(store.read(CUSTOMER_TABLE).filter(theirs).select("CustomerID").distinct(), "forgotten-keys")
    if ids.isEmpty():
        return
    member = _unknown_member(store)
    sales = store.read(FACT_TABLE).join(ids, "CustomerID", "left_semi").select(*ORDER_KEY)
    if not sales.isEmpty():
        store.merge(FACT_TABLE, sales, lambda stored, _: _moved(stored, ids, member))
    store.write(CUSTOMER_TABLE, store.read(CUSTOMER_TABLE).filter(~F.coalesce(theirs, F.lit(False))))


def _moved(fact: DataFrame, ids: DataFrame, member: int) -> DataFrame:
    """``fact`` with the sales of customers ``ids`` given to ``member``."""
    marked = fact.join(ids.select(F.col("CustomerID").alias("_forgotten")), F.col("CustomerID") == F.col("_forgotten"), "left")
    customer = F.when(F.col("_forgotten").isNotNull(), F.lit(member).cast("long")).otherwise(F.col("CustomerID"))
    return marked.withColumn("CustomerID", customer).select(*fact.columns)
