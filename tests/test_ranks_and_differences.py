"""Ranks of groups spread over partitions, digests of equal tables, entity views, and traces to archive lines."""

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import rank_within
from ledgerline.plans import pipeline, quality
from ledgerline.plans.star import ENTITY_PROPERTIES, publish_entities
from ledgerline.plans.silver import silver_first_load
from ledgerline.session import work_area
from ledgerline.sources import archives as arch
from ledgerline.sources.tables import TableStore
from tests.conftest import data_dir


def test_ranks_equal_row_numbers_where_one_group_fills_many_partitions(spark):
    month = F.when(F.col("id") % 10 == 0, F.lit(None).cast("string")).when(F.col("id") % 10 == 1, "202002").otherwise("202001")
    rows = spark.range(20_000).select(month.alias("month"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("revenue"), "id")
    order = [F.col("revenue").desc_nulls_last(), F.col("id").asc()]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_within(rows, ["month"], order)
        assert ranked.columns == ["month", "revenue", "id", "rank"]
        expected = rows.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)).cast("long"))
        assert quality.multiset_difference(expected, ranked).first() == (0, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert rank_within(rows.limit(0), ["month"], order).collect() == []


def test_only_buckets_that_differ_are_compared(spark):
    before = spark.range(5_000).select("id", F.concat(F.lit("v"), "id").alias("v"))
    shuffled = before.repartition(7, "v")
    assert quality.differing_buckets(before, shuffled) == []
    after = shuffled.withColumn("v", F.when(F.col("id") == 77, F.lit(None)).otherwise(F.col("v"))).union(before.filter("id = 5"))
    assert 1 <= len(quality.differing_buckets(before, after)) <= 3
    assert quality.rerun_diff(before, after).first() == (1, 2)
    assert quality.rerun_diff(before, shuffled).first() == (0, 0)


def test_entities_are_readable_by_name(spark):
    store = TableStore(spark, work_area(spark, "entities-test"), f"entities_{uuid.uuid4().hex[:8]}")
    tables = {pipeline.CUSTOMER_TABLE: "prior_dimcustomer", pipeline.PRODUCT_TABLE: "prior_dimproduct"}
    pipeline.seed(store, {name: jobs.table(spark, data_dir("sf0.001"), prior) for name, prior in tables.items()})
    assert set(publish_entities(store)) == {"customer", "product"}
    for entity, table in (("Customer", pipeline.CUSTOMER_TABLE), ("Product", pipeline.PRODUCT_TABLE)):
        view = spark.sql(f"SELECT * FROM {store.database}.{entity}")
        assert view.columns == ENTITY_PROPERTIES[entity.lower()]
        store.write(table, store.read(table).limit(3))
        assert spark.table(f"{store.database}.{entity}").count() == 3


def test_every_silver_row_leads_to_its_archive_line(spark):
    for tables in (data_dir("sf0.01"), data_dir("odd")):
        traced = jobs.sale_source_trace(spark, tables).collect()
        _, bronze, files = jobs.ingest(spark, tables, "trace_test")
        lines = arch.type_landed_lines(arch.read_landed_lines(files, bronze))
        silver = silver_first_load(lines, jobs.CUTOFF, jobs.RUN_TS)
        by_place = {(r.file_name, r.line_no): silver_first_load_key(r) for r in silver_lines(lines).collect()}
        places = {r.file_name: (r.archive_path, r.member_path) for r in files.collect()}
        kept = {(r.SalesOrderNumber, r.SalesOrderLineNumber): silver_first_load_key(r) for r in silver.withColumnRenamed("FileName", "file_name").collect()}
        assert len(traced) == len(kept) and sum(r.copies for r in traced) == lines.count()
        for r in traced:
            key = (r.SalesOrderNumber, r.SalesOrderLineNumber)
            assert by_place[r.file_name, r.line_no] == kept[key]
            assert not any(by_place.get((r.file_name, n)) == kept[key] for n in range(1, r.line_no))
            assert (r.archive_path, r.member_path) == places[r.file_name]


def silver_lines(lines):
    from ledgerline.plans.silver import silver_rows

    return silver_rows(lines, jobs.CUTOFF, jobs.RUN_TS, extra=["line_no"]).withColumnRenamed("FileName", "file_name")


def silver_first_load_key(row):
    """All values of a Silver row, which tell its line from others."""
    names = ["file_name", "SalesOrderNumber", "SalesOrderLineNumber", "OrderDate", "CustomerName", "Email", "Item", "Quantity", "UnitPrice", "Tax"]
    return tuple(row[name] for name in names)
