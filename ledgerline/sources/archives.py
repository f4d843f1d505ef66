"""Delivered ZIP archives -> landed Bronze CSV files -> order lines.

A ZIP file cannot be split, so the unit of parallelism is the archive: each
task opens its archives with :mod:`zipfile` inside ``mapInArrow`` and emits
writes or emits its CSV members.  Everything after that (choosing the copy of
a base name that lands, counting, typing) is ordinary Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import AUDIT, ORDER_FIELDS
from ledgerline.session import materialize
from ledgerline.sources.archive_tasks import extract_members, publish_members, split_lines, stage_members, write_files
from ledgerline.sources.bronze import source_file_name, typed_field

MEMBERS = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
STAGED_MEMBERS = T.StructType([*MEMBERS.fields[:-1], T.StructField("staged", T.StringType())])
MANIFEST = T.StructType([MEMBERS["file_name"], MEMBERS["archive_path"], MEMBERS["member_path"], MEMBERS["bytes"]])
LANDED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fields", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in ORDER_FIELDS]
)

# Default pattern of landed order files: '.csv' in any letter case.
CSV_GLOB = "*.[cC][sS][vV]"


def extract_archives(archives: DataFrame, suffix: str = ".csv") -> DataFrame:
    """One row per archive member whose name ends with ``suffix`` (any case)
    and is not a directory: ``archive_path, position, member_path, file_name,
    bytes, content``.  ``position`` counts every entry of the archive in
    central-directory order; ``file_name`` is the base name."""
    return archives.select("archive_path", "content").mapInArrow(lambda it: extract_members(it, suffix), MEMBERS)


def landing_winners(members: DataFrame) -> DataFrame:
    """The member that lands under each base name: Bronze is flat, so copies
    of a name compete and the greatest ``archive_path``, then ``position``,
    wins.  An aggregation (not a window) keeps a much-repeated name from
    gathering in one task."""
    place = ["archive_path", "position"]
    best = F.max_by(F.struct(*[c for c in members.columns if c != "file_name"]), F.struct(*place))
    return members.groupBy("file_name").agg(best.alias("w")).select("file_name", "w.*")


def land_archives(archives: DataFrame, bronze_dir: str, suffix: str = ".csv") -> DataFrame:
    """Land the winning members of ``archives`` as ``<bronze_dir>/<file_name>``,
    replacing same-named files, and return the landed-file manifest.

    The task that opens an archive writes its members to a staging folder;
    winners are chosen from names and positions alone, and only their files
    are moved.  No file content is shuffled.
    """
    staging = f"{bronze_dir}/_staging-{uuid.uuid4().hex}"
    staged = archives.select("archive_path", "content").mapInArrow(lambda it: stage_members(it, suffix, staging), STAGED_MEMBERS)
    winners = landing_winners(materialize(staged, "staged-members"))
    manifest = materialize(winners.mapInArrow(lambda it: publish_members(it, staging, bronze_dir), MANIFEST), "manifest")
    # What is left are this run's copies that lost.
    folder = archives.sparkSession._jvm.org.apache.hadoop.fs.Path(staging)
    folder.getFileSystem(archives.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
    return manifest


def land_files(files: DataFrame, bronze_dir: str) -> DataFrame:
    """Write the ``content`` of ``files`` unchanged as ``<bronze_dir>/<file_name>``,
    replacing same-named files.  Returns ``file_name`` and ``bytes``; the
    writes happen on the executors when that is evaluated."""
    return files.select("file_name", "content").mapInArrow(lambda it: write_files(it, bronze_dir), "file_name string, bytes long")


def file_inventory(spark: SparkSession, bronze_dir: str, glob: str = CSV_GLOB) -> DataFrame:
    """Landed files sorted by name, with ``length`` and ``modificationTime``,
    listed without reading their content.  Spark's own readers leave out names
    that start with ``_`` or ``.``, so the file system is asked."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{bronze_dir}/{glob}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    rows = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found or []]
    listed = spark.createDataFrame(rows, "file_name string, length long, modified long")
    return listed.select("file_name", "length", F.timestamp_millis("modified").alias("modificationTime")).orderBy("file_name")


def ingest_audit(manifest: DataFrame, source: str, run_ts: dt.datetime) -> DataFrame:
    """The audit row of one ingest: when it ran, the source, files landed."""
    return manifest.agg(
        F.lit(run_ts).cast("timestamp").alias("execution_time"),
        F.lit(source).alias("source"),
        F.count(F.lit(1)).cast("long").alias("files_loaded"),
    ).select(*AUDIT.names)


def read_landed_lines(files: DataFrame, bronze_dir: str) -> DataFrame:
    """Data lines of the landed ``files`` (``file_name``) as text, bound by position.

    One row per non-empty line after the header: ``file_name``, ``line_no``
    (1 for the first line after the header), ``fields`` (the field count
    after CSV quoting is resolved) and the nine fields; missing fields are
    NULL and fields after the ninth are ignored.  Each file is split in the
    task that reads it; the names are dealt out over the session's shuffle
    partitions.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_name").repartition(tasks, "file_name").mapInArrow(lambda it: split_lines(it, bronze_dir), LANDED_LINES)


def type_landed_lines(lines: DataFrame) -> DataFrame:
    """Typed order lines of landed files, typed exactly as Bronze lines."""
    return lines.select("file_name", "line_no", *[typed_field(name) for name in ORDER_FIELDS])


def read_orders_csv(spark: SparkSession, glob: str, header: bool = True) -> DataFrame:
    """Order-line CSV files read by Spark's CSV reader with the fixed
    nine-column text schema (columns bind by position), plus ``file_name``
    taken from the file metadata at the scan.  Typing is left to
    :func:`ledgerline.sources.bronze.parse_order_lines`."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ORDER_FIELDS])
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(glob)
    )
    return df.select(source_file_name().alias("file_name"), *ORDER_FIELDS)
