"""Past states of order lines, and Silver tables that hold keys twice."""

import datetime as dt
import uuid

from ledgerline import jobs
from ledgerline.plans import history, pipeline, quality, repair
from ledgerline.plans.silver import batch_versions
from ledgerline.schemas import ORDER_KEY, SILVER_COLUMNS
from ledgerline.session import work_area
from ledgerline.sources.tables import TableStore
from tests.conftest import data_dir


def test_any_past_silver_can_be_read_from_the_history(spark):
    lines = jobs.typed_lines(spark, data_dir("sf0.001"))
    states = jobs.order_line_history(spark, data_dir("sf0.001"))
    for when in (dt.datetime(2018, 1, 1), dt.datetime(2019, 6, 15), dt.datetime(2021, 1, 1), dt.datetime(2030, 1, 1)):
        when = when.replace(tzinfo=dt.timezone.utc)
        stood = batch_versions(lines.filter(lines.landed_at <= when)).select(*ORDER_KEY, *history.STATE)
        assert quality.multiset_difference(stood, history.silver_as_of(states, when).select(*stood.columns)).first() == (0, 0)


def test_repairing_sets_the_other_rows_aside_and_changes_nothing_more_a_second_time(spark):
    store = TableStore(spark, work_area(spark, "repair-test"), f"repair_{uuid.uuid4().hex[:8]}")
    prior = jobs.table(spark, data_dir("odd"), "prior_silver_orders").select(*SILVER_COLUMNS)
    pipeline.seed(store, {pipeline.SILVER_TABLE: prior})
    repaired = repair.repair_silver(store)
    assert quality.duplicate_keys(repaired, ORDER_KEY).isEmpty()
    removed = store.read(repair.REMOVED_TABLE).count()
    assert removed > 0 and repaired.count() + removed == prior.count()
    before = store.read_version(pipeline.SILVER_TABLE, store.version(pipeline.SILVER_TABLE))
    assert quality.multiset_difference(before, repair.repair_silver(store)).first() == (0, 0)
    assert store.read(repair.REMOVED_TABLE).isEmpty()
