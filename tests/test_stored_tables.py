"""Stored tables outlive the process that wrote them, and odd CSV text is read whole."""

import os
import subprocess
import sys
import tempfile

from ledgerline.sources.archive_tasks import csv_records
from ledgerline.sources.archives import read_orders_csv
from tests.conftest import spark

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import sys
from pyspark.sql import SparkSession
from ledgerline.sources.tables import TableStore
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
store = TableStore(spark, sys.argv[1], "kept")
rows = spark.createDataFrame([(x,) for x in sys.argv[2]], "name string")
if store.exists("members"):
    rows = store.read("members").union(rows)
store.write("members", rows)
print("ROWS", "".join(sorted(r[0] for r in store.read("members").collect())), store.version("members"))
"""


def test_a_second_process_continues_the_store():
    folder = tempfile.mkdtemp(prefix="store-")
    outputs = []
    for names in ("xyz", "a"):
        done = subprocess.run([sys.executable, "-c", RUN, folder, names], cwd=tempfile.mkdtemp(prefix="cwd-"), env={**os.environ, "PYTHONPATH": REPO}, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        outputs.append(done.stdout.split("ROWS")[1].split())
    assert outputs == [["xyz", "1"], ["axyz", "2"]]


# Made-up order lines with deliberately broken quoting.
GOOD = 'SO1,1,2020-01-01,Ana,a@example.com,"Lamp 42"" Black, L",1,2.00,0.1000'
OPEN = 'SO2,1,2020-01-01,Ana,a@example.com,"Lamp,1,2.00,0.1000'


def test_an_open_quote_costs_its_own_line_only():
    text = "\n".join(["header", GOOD, OPEN, *[GOOD] * 5000, ""])
    records = [r for _, r in csv_records(text) if r]
    assert len(records) == 5003
    assert records[1][5:7] == ['Lamp 42" Black, L', "1"]
    assert records[-1] == records[1]


def test_a_line_break_inside_quotes_is_kept():
    records = list(csv_records("header\n" + GOOD.replace("Black", "Black\nmatt") + "\n" + GOOD))
    assert [i for i, _ in records] == [0, 1, 3]
    assert records[1][1][5] == 'Lamp 42" Black\nmatt, L'


def test_spark_reader_takes_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/one.csv", "w") as f:
        f.write("a,b,c,d,e,f,g,h,i\n" + GOOD + "\n")
    row = read_orders_csv(spark, f"{folder}/*.csv").first()
    assert (row["Item"], row["Quantity"]) == ('Lamp 42" Black, L', "1")
