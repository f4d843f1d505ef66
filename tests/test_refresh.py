"""Daily runs that rewrite only what changed."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from ledgerline.operators import changed_rows, replace_keys
from ledgerline.schemas import ORDER_FIELDS, ORDER_TYPES
from pyspark.sql import types as T

TYPED = T.StructType([T.StructField("file_name", T.StringType())] + [T.StructField(n, ORDER_TYPES[n]) for n in ORDER_FIELDS])
TUESDAY, WEDNESDAY = (dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (2, 3))


def line(number, quantity=1, name="Ana Lima", item="Lamp, S", file="a.csv", at=1):
    return (file, number, at, dt.date(2021, 5, 1), name, "ana@example.com", item, quantity, None, None)


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), TYPED)


def sales(star):
    return {r.SalesOrderNumber: (r.Quantity, r.CustomerID, r.ProductID) for r in star.fact.collect()}


def test_changed_rows_and_replaced_keys(spark):
    schema = "k int, v string"
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "n"), (4, "z")], schema)
    source = spark.createDataFrame([(1, "a"), (2, None), (None, "m"), (3, "c")], schema)
    assert Counter(map(tuple, changed_rows(target, source, ["k"], ["v"]).collect())) == Counter([(1, "a"), (None, "m"), (3, "c")])
    replaced = replace_keys(target, spark.createDataFrame([(1, "x"), (1, "y"), (None, "m")], schema), ["k"])
    assert Counter(map(tuple, replaced.collect())) == Counter([(1, "x"), (1, "y"), (2, None), (None, "m"), (4, "z")])
