"""The way from a Silver row back to the line that it was taken from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.silver import WINNER_ORDER, silver_rows
from ledgerline.schemas import ORDER_KEY


def trace_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per business key of typed ``lines``: where the line that Silver keeps comes from.

    ``files`` is the manifest of landed files.  Adds ``file_name``,
    ``archive_path``, ``member_path``, ``line_no`` (the lowest, if lines of
    the file tie) and ``copies``, the lines that hold the key.  One
    aggregation chooses the line as Silver does and counts its copies, so a
    key that fills many lines is cut down before it moves.
    """
    rows = silver_rows(lines, extra=["line_no"]).withColumn("_up", -F.col("line_no"))
    # In a struct NULL is lowest, as in the order by which Silver chooses.
    kept = rows.groupBy(*ORDER_KEY).agg(F.max(F.struct(*WINNER_ORDER, "_up", "line_no")).alias("kept"), F.count(F.lit(1)).alias("copies"))
    traced = kept.select(*ORDER_KEY, F.col("kept.FileName").alias("file_name"), F.col("kept.line_no").alias("line_no"), "copies")
    places = files.select("file_name", "archive_path", "member_path")
    return traced.join(places, "file_name").select(*ORDER_KEY, "file_name", "archive_path", "member_path", "line_no", "copies")
