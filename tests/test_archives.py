"""Archive extraction, landing and parsing against a direct reading of the
ZIP files with the standard library."""

import csv
import io
import os
import zipfile
from collections import Counter

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.plans import oracle
from ledgerline.sources import archives as arch
from tests.compare import normal_rows
from tests.conftest import data_dir

ORDER_FIELDS = ["SalesOrderNumber", "SalesOrderLineNumber", "OrderDate", "CustomerName", "Email", "Item", "Quantity", "UnitPrice", "Tax"]


def archive_rows(tables):
    con = duckdb.connect()
    return con.sql(f"SELECT archive_path, content FROM read_parquet('{tables}/order_archives.parquet')").fetchall()


def expected_members(tables):
    out = []
    for path, content in archive_rows(tables):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for pos, info in enumerate(z.infolist()):
                name = info.filename
                if name.endswith("/") or not name.lower().endswith(".csv"):
                    continue
                data = z.read(info)
                out.append((path, pos, name, name.split("/")[-1], len(data), data))
    return out


def expected_winners(tables):
    best = {}
    for m in expected_members(tables):
        if m[3] not in best or (m[0], m[1]) > (best[m[3]][0], best[m[3]][1]):
            best[m[3]] = m
    return best


def expected_lines(tables):
    rows = []
    for name, m in expected_winners(tables).items():
        text = m[5].decode("utf-8")
        records = list(csv.reader(io.StringIO(text, newline="")))[1:]
        for i, record in enumerate(records, start=1):
            fields = [record[j] if j < len(record) else None for j in range(9)]
            rows.append((name, i, len(record), *fields))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request):
    path = data_dir(request.param)
    if not os.path.exists(os.path.join(path, "order_archives.parquet")):
        pytest.skip("no archives")
    return path


def test_extract_members(spark, tables):
    got = jobs.extract_archive_members(spark, tables)
    assert got.columns == ["archive_path", "position", "member_path", "file_name", "bytes", "content"]
    assert normal_rows(got.collect()) == normal_rows(expected_members(tables))


def test_ingest_lands_winners(spark, tables):
    store, bronze, manifest = jobs.ingest(spark, tables, "test_ingest")
    winners = expected_winners(tables)
    assert normal_rows(manifest.collect()) == normal_rows([(n, m[0], m[2], m[4]) for n, m in winners.items()])
    local = bronze[len("file:"):] if bronze.startswith("file:") else bronze
    landed = sorted(f for f in os.listdir(local) if not f.startswith("."))
    assert landed == sorted(winners)
    for name, m in winners.items():
        with open(os.path.join(local, name), "rb") as fh:
            assert fh.read() == m[5]
    audit = store.read("ingest_audit").collect()
    assert len(audit) == 1 and audit[0]["files_loaded"] == len(winners) and audit[0]["source"] == "order_archives"


def test_landing_is_repeatable(spark, tables):
    store, bronze, first = jobs.ingest(spark, tables, "test_rerun")
    again = arch.land_archives(jobs.table(spark, tables, "order_archives"), bronze)
    assert normal_rows(again.collect()) == normal_rows(first.collect())


def test_landed_lines_bind_by_position(spark, tables):
    _, bronze, files = jobs.ingest(spark, tables, "test_lines")
    got = arch.read_landed_lines(files, bronze)
    assert normal_rows(got.collect()) == normal_rows(expected_lines(tables))


def test_archive_rows_typed_as_bronze(spark, tables):
    got = jobs.archive_order_rows(spark, tables)
    con = duckdb.connect()
    con.sql("CREATE TABLE order_lines (file_name VARCHAR, line_no INTEGER, fields INTEGER, " + ", ".join(f"{c} VARCHAR" for c in ORDER_FIELDS) + ", landed_at TIMESTAMP)")
    con.executemany("INSERT INTO order_lines VALUES (" + ",".join(["?"] * 12) + ", NULL)", expected_lines(tables))
    want = con.sql(oracle.with_ctes(oracle.TYPED_LINES) + " SELECT file_name, line_no, " + ", ".join(ORDER_FIELDS) + " FROM typed_lines").fetchall()
    assert got.columns == ["file_name", "line_no", *ORDER_FIELDS]
    assert normal_rows(got.collect()) == normal_rows(want)


def test_malformed_lines(spark, tables):
    got = {r["file_name"]: (r["lines"], r["wrong_width"], r["bad_values"]) for r in jobs.archive_malformed_lines(spark, tables).collect()}
    typed = {(r["file_name"], r["line_no"]): r for r in jobs.archive_order_rows(spark, tables).collect()}
    want = Counter()
    per_file = {}
    for name, line_no, width, *fields in expected_lines(tables):
        row = typed[(name, line_no)]
        bad = any(fields[ORDER_FIELDS.index(c)] not in (None, "") and row[c] is None for c in ["SalesOrderLineNumber", "OrderDate", "Quantity", "UnitPrice", "Tax"])
        lines, wrong, badv = per_file.get(name, (0, 0, 0))
        per_file[name] = (lines + 1, wrong + (width != 9), badv + (width >= 9 and bad))
    assert got == per_file


def test_full_refresh_counts(spark, tables):
    got = {r["layer"]: r["rows"] for r in jobs.full_refresh_run(spark, tables).collect()}
    con = duckdb.connect()
    con.sql("CREATE TABLE order_lines (file_name VARCHAR, line_no INTEGER, fields INTEGER, " + ", ".join(f"{c} VARCHAR" for c in ORDER_FIELDS) + ", landed_at TIMESTAMP)")
    con.executemany("INSERT INTO order_lines VALUES (" + ",".join(["?"] * 12) + ", NULL)", expected_lines(tables))
    con.sql("CREATE TABLE no_dates (OrderDate DATE, Day INT, Month INT, Year INT, mmmyyyy VARCHAR, yyyymm VARCHAR)")
    con.sql("CREATE TABLE no_customers (CustomerName VARCHAR, Email VARCHAR, First VARCHAR, Last VARCHAR, CustomerID BIGINT)")
    con.sql("CREATE TABLE no_products (Item VARCHAR, ItemName VARCHAR, ItemSize VARCHAR, ProductID BIGINT)")
    base = oracle.with_ctes(oracle.TYPED_LINES, oracle.silver_cte(), oracle.gold_ctes("no_dates", "no_customers", "no_products"))
    count = lambda t: con.sql(base + f" SELECT COUNT(*) FROM {t}").fetchall()[0][0]
    want = {
        "bronze_lines": count("typed_lines"),
        "silver_orders": count("silver"),
        "dimdate_gold": count("dimdate"),
        "dimcustomer_gold": count("dimcustomer"),
        "dimproduct_gold": count("dimproduct"),
        "factsales_gold": count("fact"),
    }
    assert got == want
    assert got["factsales_gold"] == got["silver_orders"]


def test_inventory_lists_landed_files(spark, tables):
    got = {r["file_name"]: r["bytes"] for r in jobs.landed_file_inventory(spark, tables).collect()}
    assert got == {n: m[4] for n, m in expected_winners(tables).items()}


def test_spark_csv_route_agrees_with_python_splitting(spark, tables):
    strict = {r["layer"]: r["rows"] for r in jobs.strict_refresh_run(spark, tables).collect()}
    python_split = {r["layer"]: r["rows"] for r in jobs.full_refresh_run(spark, tables).collect()}
    assert strict == python_split


def test_spark_csv_silver_equals_python_split_silver(spark, tables):
    from ledgerline.plans.silver import silver_first_load
    from ledgerline.sources.bronze import parse_order_lines

    _, bronze, files = jobs.ingest(spark, tables, "test_csv_routes")
    by_python = silver_first_load(arch.type_landed_lines(arch.read_landed_lines(files, bronze)), jobs.CUTOFF, jobs.RUN_TS)
    by_spark = silver_first_load(parse_order_lines(arch.read_orders_csv(spark, f"{bronze}/{arch.CSV_GLOB}")), jobs.CUTOFF, jobs.RUN_TS)
    assert normal_rows(by_spark.collect()) == normal_rows(by_python.collect())


def test_hidden_names_header_only_files_and_bare_carriage_returns(spark, tmp_path):
    # Made up: the kinds of files that archives packed on a desktop can hold.
    header = ",".join(ORDER_FIELDS)
    members = {"a/._x.csv": f"{header}\nSO1,1,2021-05-01\n", "_y.csv": f"{header}\r\n", "plain name.CSV": f'{header}\nSO2,2,,Ana\rLima\nSO3,1,,"Rui\rSá"\r\n', "b/._x.csv": f"{header}\nSO9\n"}
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    tables = str(tmp_path)
    archives = spark.createDataFrame([("one.zip", packed.getvalue())], "archive_path string, content binary")
    archives.write.parquet(f"{tables}/order_archives.parquet")
    names = {name.split("/")[-1]: len(text.encode()) for name, text in members.items()}
    assert {r.file_name: r.bytes for r in jobs.landed_file_inventory(spark, tables).collect()} == names
    rows = {(r.file_name, r.line_no, r.SalesOrderNumber, r.CustomerName) for r in jobs.archive_order_rows(spark, tables).collect()}
    assert rows == {("._x.csv", 1, "SO9", None), ("plain name.CSV", 1, "SO2", "Ana\rLima"), ("plain name.CSV", 2, "SO3", "Rui\rSá")}
    counts = {tuple(r) for r in jobs.archive_malformed_lines(spark, tables).collect()}
    assert counts == {("._x.csv", 1, 1, 0), ("_y.csv", 0, 0, 0), ("plain name.CSV", 2, 2, 0)}
