"""Keep Silver current from Bronze lines as they land.

Bronze line files are read with the Parquet file stream source; each
micro-batch is merged into the stored Silver table inside ``foreachBatch``.
The merge stamps every line with its own ``landed_at`` and is idempotent
and independent of arrival order (see
:func:`ledgerline.plans.silver.merge_batches`), so a micro-batch replayed
after a failure, or several landing batches arriving in one micro-batch,
leave the same table.  Stream progress lives in the checkpoint location, so
a restarted stream resumes after the last committed arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.flags import DEFAULT_CUTOFF
from ledgerline.plans import pipeline
from ledgerline.schemas import BRONZE_LINES
from ledgerline.sources.bronze import parse_order_lines
from ledgerline.sources.tables import TableStore


def bronze_line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Bronze line files under ``source`` (a folder or glob) as a stream,
    oldest file first."""
    return (
        spark.readStream.schema(BRONZE_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def merge_arrivals(store: TableStore, cutoff: dt.date = DEFAULT_CUTOFF):
    """The ``foreachBatch`` function: type the arrived lines and merge them
    into stored Silver, storing it after each arrival."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        pipeline.merge_batch_rows(store, parse_order_lines(batch), cutoff)

    return merge


def stream_orders_to_silver(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Merge every file that has landed under ``source`` into Silver and
    return the stored table.  Runs until the files present at start are
    consumed; calling it again later picks up only newer files."""
    query = (
        bronze_line_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(merge_arrivals(store, cutoff))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return pipeline.merged_silver(store)
