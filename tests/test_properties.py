"""Laws that hold whatever the session settings or partitioning."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import questions
from tests.compare import normal_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


def rows_under(spark, settings, fn):
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return normal_rows(fn().collect())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.shuffle.partitions": "3"},
        {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.enabled": "false"},
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.session.timeZone": "America/Sao_Paulo"},
    ],
)
def test_results_do_not_depend_on_settings(spark, tables, settings):
    for job in (jobs.silver_first_load_job, jobs.first_load_customer_keys, jobs.gold_sales_fact, jobs.compare_periods):
        baseline = rows_under(spark, {}, lambda: job(spark, tables))
        assert rows_under(spark, settings, lambda: job(spark, tables)) == baseline, job.__name__


def test_fact_rows_equal_silver_rows_and_totals_add_up(spark, tables):
    lines = jobs.silver(spark, tables)
    star = jobs.star(spark, tables, lines)
    assert star.fact.count() == lines.count()
    totals = questions.sales_totals(star).first()
    for grain in ("day", "month", "year"):
        summed = questions.sales_by_period(star, grain).agg(F.sum("revenue"), F.sum("volume"), F.sum("lines")).first()
        assert tuple(summed) == (totals["revenue"], totals["volume"], totals["lines"]), grain
    by_size = questions.sales_by_size(star).agg(F.sum("revenue"), F.sum("lines")).first()
    assert tuple(by_size) == (totals["revenue"], totals["lines"])
    by_customer = questions.sales_by_customer(star).agg(F.sum("revenue"), F.sum("lines")).first()
    assert tuple(by_customer) == (totals["revenue"], totals["lines"])


def test_rerun_changes_only_modified_time(spark, tables):
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.rerun_unchanged(spark, tables).collect()}
    silver_rows = jobs.silver(spark, tables).count()
    assert got["silver_orders"] == (0, 0, silver_rows)
    for name in ("dimdate_gold", "dimcustomer_gold", "dimproduct_gold", "factsales_gold"):
        assert got[name] == (0, 0, 0), name


def test_second_load_keeps_first_load_keys(spark, tables):
    store = jobs.new_store(spark, "keys_stable")
    lines = jobs.typed_lines(spark, tables)
    from ledgerline.plans import pipeline

    first = pipeline.run_load(store, lines.filter(F.col("landed_at") < F.lit("2020-01-01").cast("timestamp")), jobs.CUTOFF, jobs.RUN_TS)
    before = {(r["CustomerName"], r["Email"]): r["CustomerID"] for r in first.customer.collect()}
    products_before = {r["Item"]: r["ProductID"] for r in first.product.collect()}
    second = pipeline.run_load(store, lines, jobs.CUTOFF, jobs.NEXT_RUN_TS)
    after = {(r["CustomerName"], r["Email"]): r["CustomerID"] for r in second.customer.collect()}
    products_after = {r["Item"]: r["ProductID"] for r in second.product.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert all(products_after[k] == v for k, v in products_before.items())
    assert len(set(after.values())) == len(after)
    new_ids = sorted(v for k, v in after.items() if k not in before)
    assert new_ids == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new_ids)))
