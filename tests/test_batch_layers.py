"""Silver merged batch by batch is stored after each one without being written anew each time."""

import datetime as dt

from ledgerline.plans import pipeline
from ledgerline.plans.silver import batch_versions
from ledgerline.schemas import BRONZE_LINES
from ledgerline.session import work_area
from ledgerline.sources.bronze import parse_order_lines
from tests.conftest import spark

DAYS = 9
ORDERS = 3_000


def lines(spark, day):
    """Made-up lines: new orders every day, and a correction of the first day's first order."""
    values = {"file_name": f"orders_{day:02d}.csv", "landed_at": dt.datetime(2024, 1, 1 + day), "SalesOrderLineNumber": "1", "OrderDate": "2024-01-01", "CustomerName": "Ana Example", "Email": "ana@mail.example", "Item": "Cap, M", "UnitPrice": "1.00", "Tax": "0.10"}
    rows = [{**values, "line_no": n, "SalesOrderNumber": f"S{day * ORDERS + n if n else 0}", "Quantity": str(day + 1)} for n in range(ORDERS)]
    return parse_order_lines(spark.createDataFrame([tuple(row[f.name] for f in BRONZE_LINES.fields) for row in rows], BRONZE_LINES))


def test_batches_add_layers_and_every_state_is_complete(spark):
    root = work_area(spark, "layers")
    store = pipeline.batch_store(spark, root, "layers_first")
    typed = [lines(spark, day) for day in range(DAYS)]
    for day in (0, 2, 1, *range(3, DAYS)):
        merged = pipeline.merge_batch_rows(store, typed[day])
    every = typed[0]
    for more in typed[1:]:
        every = every.unionByName(more)
    expected = sorted(map(tuple, batch_versions(every).collect()))
    assert sorted(map(tuple, merged.collect())) == expected
    assert store.version(pipeline.SILVER_TABLE) <= DAYS // 2 + 1

    pipeline.merge_batch_rows(store, typed[3])  # a batch that comes again changes nothing
    later = pipeline.batch_store(spark, root, "layers_later")
    assert later.exists(pipeline.SILVER_TABLE)
    assert sorted(map(tuple, later.read(pipeline.SILVER_TABLE).collect())) == expected
    assert sorted(map(tuple, pipeline.merged_silver(later).collect())) == expected
    assert spark.table(f"layers_later.{pipeline.SILVER_TABLE}").count() == len(expected)
