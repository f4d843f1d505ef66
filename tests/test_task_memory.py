"""Tasks that sort order lines read small parts of the table, however large it is."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import pipeline
from ledgerline.schemas import BRONZE_LINES
from ledgerline.sources.bronze import parse_order_lines

# Eight small files that count as 12 MB each, so that one task may read them all.
LARGE_FILES = {"spark.sql.files.openCostInBytes": "12m", "spark.sql.files.minPartitionNum": "1", "spark.sql.files.maxPartitionBytes": "128m"}


@pytest.fixture()
def lines(spark, tmp_path):
    """Made-up order lines in eight files."""
    saved = {k: spark.conf.get(k, None) for k in LARGE_FILES}
    for k, v in LARGE_FILES.items():
        spark.conf.set(k, v)
    values = {"SalesOrderNumber": F.concat(F.lit("SO"), F.col("id")), "SalesOrderLineNumber": F.lit("1"), "landed_at": F.current_timestamp(), "line_no": F.lit(1)}
    rows = spark.range(0, 800, 1, 8).select(*[values.get(f.name, F.lit("x")).cast(f.dataType).alias(f.name) for f in BRONZE_LINES])
    rows.write.parquet(f"{tmp_path}/order_lines.parquet")
    yield str(tmp_path)
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def reading_task(lines):
    """The lines with the number of the task that reads them in place of the file name."""
    return lines.withColumn("file_name", F.spark_partition_id().cast("string"))


def test_stored_silver_is_sorted_in_small_parts(spark, lines):
    typed = reading_task(parse_order_lines(spark.read.parquet(f"{lines}/order_lines.parquet")))
    assert typed.select("file_name").distinct().count() == 1
    silver = pipeline.load_silver(jobs.new_store(spark, f"parts_{uuid.uuid4().hex[:6]}"), typed)
    assert silver.count() == 800
    assert silver.select("FileName").distinct().count() >= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_silver_in_memory_is_sorted_in_small_parts(spark, lines, monkeypatch):
    typed_lines = jobs.typed_lines
    monkeypatch.setattr(jobs, "typed_lines", lambda *place: reading_task(typed_lines(*place)))
    assert jobs.silver(spark, lines).select("FileName").distinct().count() >= 4
