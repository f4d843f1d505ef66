"""Order files read line by line from one folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.load_audit import append_load_audit
from ledgerline.plans.silver import empty_silver, merge_batches, batch_versions
from ledgerline.schemas import ORDER_FIELDS, ORDER_KEY, ORDER_TYPES
from ledgerline.session import work_area
from ledgerline.sources import csv_folder
from ledgerline.sources.tables import TableStore
from pyspark.sql import types as T

# Made up, with deliberately broken quoting.
FIELDS = [
    ("a,b,,c", ["a", "b", "", "c"]),
    (",", ["", ""]),
    ('"a,b",c', ["a,b", "c"]),
    ('"say ""hi""",x', ['say "hi"', "x"]),
    ('a"b,"c', ['a"b', "c"]),
    ('x,"never closed, to the end', ["x", "never closed, to the end"]),
    ('"","""",y', ["", '"', "y"]),
    ('"a"b,c', ["ab", "c"]),
    ('"' + 'ab""' * 50_000 + '",z', ['ab"' * 50_000, "z"]),
]


@pytest.mark.parametrize("line, fields", FIELDS)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_folder.split_fields(df.line)).first()[0] == fields


def test_names_come_back(spark):
    df = spark.createDataFrame([(n,) for n in ["_a.csv", ".b", "a_.csv", "%5Fa", "50%.csv", "a b+c.csv"]], "n string")
    landed = df.select("n", csv_folder.landed_name(df.n).alias("landed")).collect()
    assert not [r for r in landed if r.landed[0] in "_."]
    assert df.filter(csv_folder.original_name(csv_folder.landed_name(df.n)) != df.n).isEmpty()


def test_a_large_file_is_read_by_several_tasks_and_loses_its_header_only(spark):
    header = "\r\n  \r\n" + ",".join(reversed(ORDER_FIELDS)) + "\r\n"
    body = "".join(f"SO{i},1,2021-05-01,Ana\rLima,,Lamp,2,1.5,\r\n" for i in range(40_000))
    files = [("_big one+.csv", (header + body).encode()), ("small.csv", b"SO-x,1\n" * 2), ("header.csv", header.encode()), ("none.csv", b"")]
    folder = f"{work_area(spark, 'csv-test')}/bronze"
    df = spark.createDataFrame(files, "file_name string, content binary")
    assert {r.file_name: r.bytes for r in csv_folder.land_files(df, folder).collect()} == {name: len(content) for name, content in files}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300_000)
    try:
        lines = csv_folder.read_lines(spark, folder)
        assert lines.filter("file_name = '_big one+.csv'").select(F.spark_partition_id()).distinct().count() > 3
        rows = csv_folder.order_lines(csv_folder.data_lines(lines, df.filter("file_name in ('_big one+.csv', 'header.csv')")))
        counts = {r.file_name: r["count"] for r in rows.groupBy("file_name").count().collect()}
        assert counts == {"_big one+.csv": 40_000, "small.csv": 2}
        assert rows.filter("SalesOrderNumber = 'SO39999'").first().CustomerName == "Ana\rLima"
        assert rows.filter("SalesOrderNumber = 'SalesOrderNumber' or Quantity is null").count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_load_audit_equals_merging_batch_by_batch(spark):
    day = lambda n: dt.datetime(2021, 6, n, tzinfo=dt.timezone.utc)
    typed = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())] + [T.StructField(n, ORDER_TYPES[n]) for n in ORDER_FIELDS])
    row = lambda batch, number, quantity: (f"{batch}.csv", day(batch), number, 1, None, " Ana ", None, "Lamp", quantity, None, None)
    rows = [row(1, "A", 1), row(1, "A", 1), row(1, None, 1), row(2, "A", 1), row(2, "B", 4), row(3, "A", 2), row(3, None, None), row(3, "B", 4), row(4, "A", 2)]
    lines = spark.createDataFrame(rows, typed)
    silver, expected = empty_silver(spark), []
    values = ["OrderDate", "CustomerName", "Email", "Item", "Quantity", "UnitPrice", "Tax"]
    for batch in range(1, 5):
        mine = lines.filter(lines.landed_at == F.lit(day(batch)))
        before = {tuple(r[k] for k in ORDER_KEY): [r[v] for v in values] for r in silver.collect()}
        silver = merge_batches(silver, batch_versions(mine))
        after = {tuple(r[k] for k in ORDER_KEY): [r[v] for v in values] for r in silver.collect()}
        keys = {tuple(r[k] for k in ORDER_KEY) for r in mine.collect()}
        old = keys & before.keys()
        expected.append((mine.count(), len(keys), len(keys - old), len(old), sum(before[k] != after[k] for k in old), len(after)))
    root = work_area(spark, "audit-test")
    store = TableStore(spark, root, f"audit_{root[-8:]}")
    append_load_audit(store, lines.filter(lines.landed_at < F.lit(day(3))))
    log = append_load_audit(store, lines).orderBy("landed_at").collect()
    assert [tuple(r)[1:] for r in log] == expected
