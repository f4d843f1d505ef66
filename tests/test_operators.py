"""Generic operators on small hand-made tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import (
    assign_keys,
    distinct_count,
    extend_dimension,
    insert_missing,
    keep_greatest,
    latest_rows,
    max_key,
    merge_into,
    merge_newest,
    merge_replacing,
    new_members,
    preview,
)
from ledgerline.operators import merge
from ledgerline.plans.gold import FACT, merge_fact


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else sorted((tuple(r) for r in df.collect()), key=str)


def test_keep_greatest_nulls_lose_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("k", 1, "b", None), ("k", 1, None, 9), ("k", 1, "a", 5), (None, None, "x", 1), (None, None, "y", 0), ("j", 2, None, None)],
        "a string, b int, f string, g int",
    )
    got = keep_greatest(df, ["a", "b"], ["f", "g"])
    assert got.columns == ["a", "b", "f", "g"]
    assert sorted(rows(got), key=str) == sorted([("k", 1, "b", None), (None, None, "y", 0), ("j", 2, None, None)], key=str)


def test_merge_updates_every_copy_and_keeps_unlisted_columns(spark):
    target = spark.createDataFrame(
        [("a", 1, "old", 1), ("a", 1, "old2", 2), (None, 2, "nullkey", 3), ("b", 3, "keep", 4)], "k string, n int, v string, created int"
    )
    source = spark.createDataFrame([("a", 1, None, 10), (None, 2, "new", 11), ("c", 5, "ins", 12)], "k string, n int, v string, created int")
    got = merge_into(target, source, ["k", "n"], update=["v"])
    assert sorted(rows(got), key=str) == sorted(
        [("a", 1, None, 1), ("a", 1, None, 2), (None, 2, "new", 3), ("b", 3, "keep", 4), ("c", 5, "ins", 12)], key=str
    )


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_merges_by_key_give_the_rows_of_merge_into(spark, monkeypatch, broadcast):
    """Repeated and partly NULL keys on both sides, more and fewer of them matched than not."""
    monkeypatch.setattr(merge, "BROADCAST_KEYS", broadcast)
    schema = "k string, n int, v string, created int"
    stored = [("a", 1, "old", 1), ("a", 1, "old", 1), ("a", 1, "old2", 2), (None, 2, "x", 3), (None, None, "y", 4), (None, None, "z", 4), ("b", None, "keep", 5)]
    lines = [("a", 1, None, 9), ("a", 1, "new", 9), (None, None, "n", 9), ("b", 3, "ins", 9), ("b", 3, "int", 9), ("", 0, "zero", 9), (None, 0, "ins", 9)]
    for target, arriving in ((stored, lines), (stored + [("c", i, "c", i) for i in range(9)], lines), (stored, []), ([], lines)):
        target, arriving = spark.createDataFrame(target, schema), spark.createDataFrame(arriving, schema)
        source = keep_greatest(arriving, ["k", "n"], ["v"])
        assert rows(merge_newest(target, arriving, ["k", "n"], ["v"], ["v"])) == rows(merge_into(target, source, ["k", "n"], ["v"]))
        assert rows(merge_replacing(target, source, ["k", "n"])) == rows(merge_into(target, source, ["k", "n"]))


def test_reloaded_facts_stay_where_they_are(spark):
    fact = spark.createDataFrame([(f"SO{i}", 1, i, i, None, None, 2, None, None, None) for i in range(50)], FACT)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_fact(fact, fact)
        assert rows(merged) == rows(fact)
        assert "hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_insert_missing_never_updates(spark):
    target = spark.createDataFrame([("a", 1)], "k string, id long")
    source = spark.createDataFrame([("a", 9), ("b", 2)], "k string, id long")
    assert rows(insert_missing(target, source, ["k"])) == [("a", 1), ("b", 2)]


def test_new_members_exact_match(spark):
    stage = spark.createDataFrame([("Ana", "a@x"), ("Ana", "A@x"), ("Ana", "a@x"), (None, "n@x")], "n string, e string")
    existing = spark.createDataFrame([("Ana", "a@x", 1), (None, "n@x", 2)], "n string, e string, id long")
    assert sorted(rows(new_members(stage, existing, ["n", "e"])), key=str) == sorted([("Ana", "A@x"), (None, "n@x")], key=str)


def test_max_key_of_empty_is_zero(spark):
    empty = spark.createDataFrame([], "id long")
    assert max_key(empty, "id").first()[0] == 0


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (1,), (2,)], "v int")
    assert distinct_count(df, "v").first()[0] == 3


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abcÉé z", min_size=0, max_size=4), min_size=0, max_size=40, unique=True), st.integers(1, 7))
def test_assign_keys_is_the_global_rank(spark, names, partitions):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(partitions)
    got = {r["name"]: r["id"] for r in assign_keys(df, ["name"], "id", start=100).collect()}
    ranked = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == {n: 101 + i for i, n in enumerate(ranked)}


def test_extend_dimension_keeps_keys_and_numbers_above_max(spark):
    existing = spark.createDataFrame([("b", 7), ("z", 3)], "item string, pid long")
    stage = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "item string")
    got = extend_dimension(existing, stage, ["item"], "pid")
    assert rows(got, "pid") == [("z", 3), ("b", 7), ("a", 8), ("c", 9)]


def test_preview_returns_rows_of_the_table(spark):
    df = spark.range(30)
    assert len({r["id"] for r in preview(df, 10).collect()} & set(range(30))) == 10
    assert preview(df.limit(3), 10).count() == 3


def test_latest_rows_ranks_nulls_last(spark):
    df = spark.createDataFrame([(None, "a"), (3, "b"), (3, "a"), (1, "c")], "d int, k string")
    got = latest_rows(df, "d", 3, ["k"])
    assert rows(got, "rank") == [(1, 3, "a"), (2, 3, "b"), (3, 1, "c")]


def test_summarize_with_a_filter_on_sale_columns(spark):
    from ledgerline.plans.questions import summarize
    from ledgerline.plans.star import Star

    fact = spark.createDataFrame(
        [("S1", 1, 1, 1, None, 20200101, 5, None, None, None), ("S2", 1, 1, 1, None, 20200101, 1, None, None, None)],
        "SalesOrderNumber string, SalesOrderLineNumber int, CustomerID long, ProductID long, OrderDate date, DateKey int,"
        " Quantity int, UnitPrice decimal(18,4), Tax decimal(18,4), SalesAmount decimal(18,2)",
    )
    dates = spark.createDataFrame([(None, 1, 1, 2020, "Jan-2020", "202001", 20200101)], "OrderDate date, Day int, Month int, Year int, mmmyyyy string, yyyymm string, DateKey int")
    customers = spark.createDataFrame([], "CustomerName string, Email string, First string, Last string, CustomerID long")
    products = spark.createDataFrame([], "Item string, ItemName string, ItemSize string, ProductID long")
    star = Star(fact, customers, products, dates)
    assert [tuple(r) for r in summarize(star, ["Year"], ["Quantity"], "Quantity > 2").collect()] == [(2020, 5)]
    assert [tuple(r) for r in summarize(star, ["Year"], ["Quantity"], "Month = 1").collect()] == [(2020, 6)]
