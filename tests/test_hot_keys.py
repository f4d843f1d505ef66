"""Operators stay exact when one key holds a third of all rows and Spark
splits or pre-reduces that key.  Broadcasts are switched off and the skew
thresholds lowered so that the sort-merge and skew-split paths really run."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import assign_keys, keep_greatest, merge_into
from ledgerline.plans.gold import build_fact
from ledgerline.plans.quality import orphan_keys
from ledgerline.plans.questions import customer_top_products, sales_by_customer
from ledgerline.plans.star import Star, star_wide_view

SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW}
    for k, v in SKEW.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_rows(n=9000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = None if i % 3 == 0 else f"k{rng.randrange(n // 3)}"
        rows.append((key, rng.randrange(5), rng.choice(["a", "b", None]), i))
    return rows


def test_keep_greatest_with_a_hot_null_key(skewed):
    rows = hot_rows()
    df = skewed.createDataFrame(rows, "k string, v int, t string, i int").repartition(8)
    got = {r["k"]: tuple(r) for r in keep_greatest(df, ["k"], ["v", "t", "i"]).collect()}
    want = {}
    for row in rows:
        rank = (row[1], row[2] is not None, row[2] or "", row[3])
        if row[0] not in want or rank > want[row[0]][0]:
            want[row[0]] = (rank, row)
    assert got == {k: r for k, (_, r) in want.items()}


def test_merge_with_a_hot_target_key(skewed):
    rows = hot_rows()
    target = skewed.createDataFrame(rows, "k string, v int, t string, i int")
    source = skewed.createDataFrame([(None, 99, "new", -1), ("k1", 98, "upd", -2), ("fresh", 1, "ins", -3)], "k string, v int, t string, i int")
    got = merge_into(target, source, ["k"], update=["v", "t"])
    assert got.count() == len(rows) + 1
    hot = got.filter(F.col("k").isNull()).agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
    assert tuple(hot) == (99, 99, sum(1 for r in rows if r[0] is None))
    assert got.filter("k = 'fresh'").count() == 1
    assert {r["i"] for r in got.filter("k = 'k1'").collect()} == {r[3] for r in rows if r[0] == "k1"}


def test_questions_with_a_hot_customer(skewed):
    rng = random.Random(3)
    facts = []
    for i in range(6000):
        customer = 1 if i % 3 == 0 else rng.randrange(2, 300)
        facts.append((f"SO{i // 3}", i % 3 + 1, customer, rng.randrange(1, 40), None, None, rng.randrange(1, 9), None, None, None))
    fact = skewed.createDataFrame(
        facts,
        "SalesOrderNumber string, SalesOrderLineNumber int, CustomerID long, ProductID long, OrderDate date, DateKey int,"
        " Quantity int, UnitPrice decimal(18,4), Tax decimal(18,4), SalesAmount decimal(18,2)",
    )
    customers = skewed.createDataFrame([(f"c{i}", f"c{i}@x.example", f"c{i}", None, i) for i in range(1, 300)], "CustomerName string, Email string, First string, Last string, CustomerID long")
    empty = skewed.createDataFrame([], "Item string, ItemName string, ItemSize string, ProductID long")
    dates = skewed.createDataFrame([], "OrderDate date, Day int, Month int, Year int, mmmyyyy string, yyyymm string, DateKey int")
    star = Star(fact, customers, empty, dates)
    per = {r["CustomerID"]: (r["lines"], r["orders"], r["volume"]) for r in sales_by_customer(star).collect()}
    want = {}
    for f in facts:
        lines, orders, volume = want.get(f[2], (0, set(), 0))
        want[f[2]] = (lines + 1, orders | {f[0]}, volume + f[6])
    assert per == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}
    top = {(r["CustomerID"], r["rank"]): (r["ProductID"], r["volume"]) for r in customer_top_products(star, 3).collect()}
    volumes = {}
    for f in facts:
        volumes[(f[2], f[3])] = volumes.get((f[2], f[3]), 0) + f[6]
    for customer in want:
        ranked = sorted(((v, p) for (c, p), v in volumes.items() if c == customer), key=lambda x: (-x[0], x[1]))[:3]
        assert [top[(customer, i + 1)] for i in range(len(ranked))] == [(p, v) for v, p in ranked]


def test_assign_keys_with_many_members(skewed):
    names = [f"m{i:05d}" for i in range(5000)]
    random.Random(1).shuffle(names)
    df = skewed.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = {r["name"]: r["id"] for r in assign_keys(df, ["name"], "id", start=10).collect()}
    assert got == {n: 11 + i for i, n in enumerate(sorted(names))}


def test_joins_split_a_hot_customer(skewed):
    """Made-up sales of which one customer places a third."""
    i = F.col("id").cast("int")
    customer = F.when(i % 3 == 0, 1).otherwise(i % 900 + 2).cast("string")
    lines = skewed.range(0, 60000, 1, 8).select(
        F.concat(F.lit("SO"), i).alias("SalesOrderNumber"), F.lit(1).alias("SalesOrderLineNumber"), F.lit(None).cast("date").alias("OrderDate"),
        customer.alias("CustomerName"), customer.alias("Email"), (i % 50).cast("string").alias("Item"), F.lit(2).alias("Quantity"),
        F.lit(3).cast("decimal(18,4)").alias("UnitPrice"), F.lit(1).cast("decimal(18,4)").alias("Tax"),
    )
    customers = skewed.range(1, 903).select(*[F.col("id").cast("string").alias(c) for c in ("CustomerName", "Email", "First", "Last")], F.col("id").alias("CustomerID"))
    products = skewed.range(50).select(*[F.col("id").cast("string").alias(c) for c in ("Item", "ItemName", "ItemSize")], F.col("id").alias("ProductID"))
    dates = skewed.createDataFrame([], "OrderDate date, Day int, Month int, Year int, mmmyyyy string, yyyymm string, DateKey int")
    fact = build_fact(lines, customers, products, dates)
    stored = lines.select("SalesOrderNumber", "SalesOrderLineNumber", "OrderDate", F.col("CustomerName").cast("long").alias("CustomerID"), F.col("Item").cast("long").alias("ProductID"), F.lit(None).cast("int").alias("DateKey"), "Quantity", "UnitPrice", "Tax", F.lit(7).cast("decimal(18,2)").alias("SalesAmount"))
    star = Star(stored, customers, products, dates)
    for name, df, rows in (("fact", fact, 60000), ("wide view", star_wide_view(star), 60000), ("orphans", orphan_keys(star), 3)):
        assert len(df.collect()) == rows
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString(), name
