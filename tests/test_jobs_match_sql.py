"""Every job with a SQL statement of its result returns exactly those rows,
on the small tables and on the copy with nulls, repeats and odd keys."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans import oracle
from tests.compare import assert_same
from tests.conftest import data_dir

STREAMED = {"stream_orders_to_silver"}
NAMES = sorted(n for n in oracle.all_queries() if n not in STREAMED)


def job(name):
    return getattr(jobs, name + "_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, name):
    tables = data_dir("sf0.001")
    assert_same(job(name)(spark, tables), tables, oracle.all_queries()[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, name):
    tables = data_dir("odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    assert_same(job(name)(spark, tables), tables, oracle.all_queries()[name])
