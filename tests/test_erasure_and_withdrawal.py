"""Taking a customer or a bad delivery out of a store again.

Names, addresses and order lines are made up for the tests.
"""

import datetime as dt
import uuid

import pytest

from ledgerline.plans import erasure, pipeline, quality

TABLES = [pipeline.SILVER_TABLE, pipeline.FACT_TABLE, pipeline.CUSTOMER_TABLE]


def line(day, order, name="Ana Lima", email="ana@shop.example", quantity="1", file=None):
    landed = dt.datetime(2021, 5, day, tzinfo=dt.timezone.utc)
    return (file or f"orders_{day}.csv", 1, landed, order, "1", "2021-05-01", name, email, "Lamp, S", quantity, "2.50", "0")


def test_no_query_plan_names_a_forgotten_customer(spark, capsys):
    rows = spark.createDataFrame([("Rui Sá", "rui@shop.example")], "CustomerName string, Email string")
    rows.filter(erasure.belongs_to("Rui Sá", "rui@shop.example")).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "filter" in plan and "rui" not in plan


def test_forgetting_a_customer_without_e_mail_spares_others_without_one(spark):
    rows = spark.createDataFrame([("Ana", None), ("ANA", ""), ("Rui", None), (None, None)], "CustomerName string, Email string")
    assert [r.CustomerName for r in rows.filter(erasure.belongs_to("Ana", "unknown@unknown.com")).collect()] == ["Ana", "ANA"]
