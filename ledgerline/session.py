"""Where a job keeps the files it writes.

Jobs never use a machine-local temporary folder on a cluster.  Shared scratch
space comes from the session's ``spark.checkpoint.dir``; only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Bytes of files that one task reads at most where it has to sort them.  Order lines take some twenty times as much
#: memory as in a compressed file.
SORTED_BYTES = 16 * 1024 * 1024
_SPLIT = "spark.sql.files.maxPartitionBytes"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-checkpoint-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_area(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint root and read
    it back, cutting the lineage.

    Used where a result is read several times or its row layout must be
    fixed.  Unlike ``Dataset.checkpoint`` the rows are computed once (no
    second pass to fill an RDD checkpoint) and later reads prune columns.
    """
    spark = df.sparkSession
    path = work_area(spark, label)
    df.write.mode("errorifexists").parquet(f"{path}/data")
    return spark.read.parquet(f"{path}/data")


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Within this block, queries read files in tasks of at most ``SORTED_BYTES``.

    A step that sorts its input before the first shuffle holds all that a task
    reads in memory.  With the usual split size that grows with the table up to
    more than a gigabyte a task.  A smaller size set by the session stays."""
    before = spark.conf.get(_SPLIT)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(_SPLIT, str(min(size, SORTED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT, before)
