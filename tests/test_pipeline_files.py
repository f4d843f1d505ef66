"""Two loads of small order files through the stored pipeline.

The order lines, names and e-mails below are made up for the test.
"""

import datetime as dt
import decimal
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import pipeline, quality
from ledgerline.sources.archives import read_orders_csv
from ledgerline.sources.bronze import parse_order_lines
from ledgerline.sources.tables import TableStore

D = decimal.Decimal
UTC = dt.timezone.utc
HEADER = "SalesOrderNumber,SalesOrderLineNumber,OrderDate,CustomerName,Email,Item,Quantity,UnitPrice,Tax\n"
FIRST = HEADER + (
    'SO1,1,2019-07-31," Ana Lima "," ANA@Example.com ","Lantern 7 Black, 42",1,3399.99,271.9992\n'
    "SO1,2,2019-07-31,Ana Lima,ana@example.com,Water Bottle,2,4.99,0.7984\n"
    "SO1,2,2019-07-31,Ana Lima,ana@example.com,Water Bottle,2,4.99,0.7984\n"
    'SO2,1,2019-08-01,,,"Jersey, M, Blue",1,1.00,0.005\n'
    'SO3,1,2019-08-01,Kai," ",Water Bottle,3,4.99,1.1976\n'
    "SO4,1,not-a-date,Jo de Souza,jo@example.com,,x,10.00,0.80\n"
)
SECOND = HEADER + (
    "SO1,2,2019-07-31,Ana Lima,ana@example.com,Water Bottle,5,4.99,1.996\n"
    'SO5,1,2020-01-15,Bo Reis,bo@example.com,"Lantern 7 Black, 44",1,3399.99,271.9992\n'
)


@pytest.fixture()
def folder():
    path = tempfile.mkdtemp(prefix="ledgerline-files-")
    with open(os.path.join(path, "2019.csv"), "w") as fh:
        fh.write(FIRST)
    return path


def store_for(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-store-")
    return TableStore(spark, root, f"files_{uuid.uuid4().hex[:8]}")


def load(spark, store, folder, run_ts):
    lines = parse_order_lines(read_orders_csv(spark, f"{folder}/*.[cC][sS][vV]"))
    return pipeline.run_load(store, lines, run_ts=run_ts)


def by_key(df, col):
    return {(r["SalesOrderNumber"], r["SalesOrderLineNumber"]): r[col] for r in df.collect()}


def test_two_loads(spark, folder):
    store = store_for(spark)
    star = load(spark, store, folder, dt.datetime(2024, 1, 1, tzinfo=UTC))
    silver = store.read("silver_orders")
    assert silver.count() == 5
    amounts = by_key(star.fact, "SalesAmount")
    assert amounts == {("SO1", 1): D("3671.99"), ("SO1", 2): D("10.78"), ("SO2", 1): D("1.01"), ("SO3", 1): D("16.17"), ("SO4", 1): None}
    assert star.fact.agg(F.sum("SalesAmount")).first()[0] == D("3699.95")
    customers = {r["CustomerName"]: (r["Email"], r["First"], r["Last"], r["CustomerID"]) for r in star.customer.collect()}
    assert customers == {
        "Ana Lima": ("ana@example.com", "Ana", "Lima", 1),
        "Jo de Souza": ("jo@example.com", "Jo", "de", 2),
        "Kai": ("", "Kai", None, 3),
        "Unknown": ("unknown@unknown.com", "Unknown", None, 4),
    }
    products = {r["Item"]: (r["ItemName"], r["ItemSize"], r["ProductID"]) for r in star.product.collect()}
    assert products == {
        "Jersey, M, Blue": ("Jersey", "M", 1),
        "Lantern 7 Black, 42": ("Lantern 7 Black", "42", 2),
        "Water Bottle": ("Water Bottle", None, 3),
    }
    flagged = by_key(silver, "IsFlagged")
    assert flagged == {("SO1", 1): True, ("SO1", 2): True, ("SO2", 1): False, ("SO3", 1): False, ("SO4", 1): False}
    assert star.date.count() == 2
    assert by_key(star.fact, "DateKey")[("SO4", 1)] is None and by_key(star.fact, "ProductID")[("SO4", 1)] is None

    with open(os.path.join(folder, "2020.csv"), "w") as fh:
        fh.write(SECOND)
    star = load(spark, store, folder, dt.datetime(2024, 1, 2, tzinfo=UTC))
    silver = store.read("silver_orders")
    assert silver.count() == 6
    assert star.fact.agg(F.sum("SalesAmount")).first()[0] == D("7388.11")
    assert by_key(star.fact, "SalesAmount")[("SO1", 2)] == D("26.95")
    assert by_key(silver, "FileName")[("SO1", 2)] == "2020.csv"
    assert by_key(silver, "CreatedTS")[("SO1", 2)] == dt.datetime(2024, 1, 1, tzinfo=UTC).astimezone().replace(tzinfo=None)
    ids = {r["CustomerName"]: r["CustomerID"] for r in star.customer.collect()}
    assert ids["Bo Reis"] == 5 and ids["Ana Lima"] == 1 and ids["Unknown"] == 4
    pids = {r["Item"]: r["ProductID"] for r in star.product.collect()}
    assert pids["Lantern 7 Black, 44"] == 4 and pids["Water Bottle"] == 3
    assert star.date.count() == 3

    before = {name: store.version(name) for name in ["silver_orders", *pipeline.GOLD_TABLES]}
    load(spark, store, folder, dt.datetime(2024, 1, 3, tzinfo=UTC))
    for name, version in before.items():
        diff = quality.rerun_diff(store.read_version(name, version), store.read(name)).first()
        assert (diff["only_before"], diff["only_after"]) == (0, 0), name


def test_headerless_file_keeps_first_row_only_without_header(spark):
    path = tempfile.mkdtemp(prefix="ledgerline-noheader-")
    with open(os.path.join(path, "2019.csv"), "w") as fh:
        fh.write(FIRST[len(HEADER):])
    assert read_orders_csv(spark, f"{path}/*.csv", header=True).count() == 5
    assert read_orders_csv(spark, f"{path}/*.csv", header=False).count() == 6


def test_null_business_key_loaded_twice_is_one_row(spark):
    path = tempfile.mkdtemp(prefix="ledgerline-nullkey-")
    with open(os.path.join(path, "2019.csv"), "w") as fh:
        fh.write(HEADER + ",1,2019-01-01,Ana,a@x.example,Cap,1,1.00,0.10\n")
    store = store_for(spark)
    load(spark, store, path, dt.datetime(2024, 1, 1, tzinfo=UTC))
    load(spark, store, path, dt.datetime(2024, 1, 2, tzinfo=UTC))
    assert store.read("silver_orders").count() == 1
    assert store.read("factsales_gold").count() == 1


def test_store_adds_columns_once_and_keeps_versions(spark):
    store = store_for(spark)
    old = spark.createDataFrame([(dt.date(2019, 1, 1), 1)], "OrderDate date, Day int")
    store.write("dimdate_gold", old)
    from pyspark.sql import types as T

    field = T.StructType([T.StructField("datekey", T.IntegerType())])
    first = store.add_missing_columns("dimdate_gold", field)
    second = store.add_missing_columns("dimdate_gold", T.StructType([T.StructField("DateKey", T.IntegerType())]))
    assert first.columns == ["OrderDate", "Day", "datekey"] and second.columns == first.columns
    assert second.first()["datekey"] is None
    store.write("dimdate_gold", second.withColumn("datekey", F.lit(20190101)))
    assert store.version("dimdate_gold") == 2
    assert store.read("dimdate_gold").first()["datekey"] == 20190101
    assert store.read_version("dimdate_gold", 1).count() == 1


def test_unfinished_version_is_never_read(spark):
    store = store_for(spark)
    store.write("t", spark.createDataFrame([(1,)], "v int"))
    bad = spark.createDataFrame([(0,)], "v int").select((F.lit(1) / F.col("v")).cast("int").alias("v"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.write("t", bad)
    assert [r["v"] for r in store.read("t").collect()] == [1]
    assert store.version("t") == 1


def test_strict_run_passes_clean_files(spark, folder):
    store = store_for(spark)
    star = pipeline.run_pipeline(spark, f"{folder}/*.csv", store, run_ts=dt.datetime(2024, 1, 1, tzinfo=UTC), strict=True)
    assert star.fact.count() == 5


def test_strict_run_stops_on_duplicate_silver_keys(spark, folder):
    store = store_for(spark)
    # A stored Silver table that already repeats a key, as an old faulty load might leave it.
    bad = spark.createDataFrame([("SO9", 1), ("SO9", 1)], "SalesOrderNumber string, SalesOrderLineNumber int")
    from ledgerline.plans.silver import empty_silver

    template = empty_silver(spark)
    rows = bad.select(*[F.col(c) if c in bad.columns else F.lit(None).cast(template.schema[c].dataType).alias(c) for c in template.columns])
    store.write("silver_orders", rows)
    with pytest.raises(pipeline.CheckFailed):
        pipeline.run_pipeline(spark, f"{folder}/*.csv", store, run_ts=dt.datetime(2024, 1, 1, tzinfo=UTC), strict=True)
    assert not store.exists("factsales_gold")


def test_malformed_csv_rows(spark):
    path = tempfile.mkdtemp(prefix="ledgerline-bad-")
    with open(os.path.join(path, "2021.csv"), "w") as fh:
        fh.write(
            HEADER
            + "SO1,1,2021-01-02,Ana,a@x.example,Cap,1,1.00,0.10\n"
            + "SO1,2,2021-02-30,Ana,a@x.example,Cap,two,1.00,0.10\n"
            + "SO1,3,2021-01-02,Ana,a@x.example\n"
            + "SO1,4,2021-01-02,Ana,a@x.example,Cap,1,1.00,0.10,extra\n"
        )
    got = quality.malformed_csv_rows(spark, f"{path}/*.csv").collect()
    assert [(r["file_name"], r["rows"], r["wrong_width"], r["bad_values"]) for r in got] == [("2021.csv", 4, 2, 1)]


def test_partitioned_fact_is_pruned_by_a_date_filter(spark, folder):
    root = tempfile.mkdtemp(prefix="ledgerline-part-")
    store = TableStore(spark, root, f"part_{uuid.uuid4().hex[:8]}", partitioning={"factsales_gold": ["DateKey"]})
    load(spark, store, folder, dt.datetime(2024, 1, 1, tzinfo=UTC))
    with open(os.path.join(folder, "2020.csv"), "w") as fh:
        fh.write(SECOND)
    star = load(spark, store, folder, dt.datetime(2024, 1, 2, tzinfo=UTC))
    assert star.fact.count() == 6
    assert star.fact.agg(F.sum("SalesAmount")).first()[0] == D("7388.11")
    from ledgerline.plans import questions

    jan = questions.customer_month_sales(star, "Bo Reis", "bo@example.com", "202001")
    assert [tuple(r)[2:] for r in jan.collect()] == [(1, 1, 1, D("3671.99"))]
    plan = jan._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_a_rejected_line_never_hides_a_valid_copy(spark):
    """Made-up lines: the later copy of SO1 has an unreadable quantity, one line lacks its key."""
    fields = "file_name string, line_no int, landed_at timestamp, " + ", ".join(f"{c} string" for c in HEADER.strip().split(","))
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    good = ("SO1", "1", "2020-01-01", "Ana Lima", "ana@example.com", "Water Bottle", "2", "4.99", "0.5")
    lines = [("a.csv", 1, when, *good), ("b.csv", 1, when, *good[:6], "two", *good[7:]), ("b.csv", 2, when, None, "x1", *good[2:])]
    store = store_for(spark)
    rejected = pipeline.load_valid_lines(store, spark.createDataFrame(lines, fields))
    problems = {tuple(r) for r in rejected.select("file_name", "line_no", F.inline("problems")).collect()}
    assert problems == {("b.csv", 1, "Quantity", "unreadable", "two"), ("b.csv", 2, "SalesOrderNumber", "missing", None), ("b.csv", 2, "SalesOrderLineNumber", "unreadable", "x1")}
    assert [(r["FileName"], r["Quantity"]) for r in store.read(pipeline.SILVER_TABLE).collect()] == [("a.csv", 2)]
