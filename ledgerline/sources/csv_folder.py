"""A folder of landed order CSV files, with and without header lines.

Files are landed unchanged and read as lines by Spark's text source, which
splits large files over tasks.  Every line end closes a record, so a broken
line costs no other.  Which line is a file's header is found by the least
position of its non-blank lines, wherever its first block was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import ORDER_FIELDS
from ledgerline.sources import archives
from ledgerline.sources.bronze import source_file_name, typed_field

# One field after its comma.  A quote that is never closed reaches to the end of
# the line; possessive groups keep long fields from being tried twice.
FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?+|[^,]*+)'
QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)'
LINE = "line"


def landed_name(file_name: Column) -> Column:
    """A name that Spark reads: a leading ``_`` or ``.``, which would hide the file, is written as a percent code."""
    escaped = F.replace(file_name, F.lit("%"), F.lit("%25"))
    return F.regexp_replace(F.regexp_replace(escaped, r"^_", "%5F"), r"^\.", "%2E")


def original_name(landed: Column) -> Column:
    """The file name that :func:`landed_name` was given."""
    plain = F.regexp_replace(F.regexp_replace(landed, "^%5F", "_"), "^%2E", ".")
    return F.replace(plain, F.lit("%25"), F.lit("%"))


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the ``content`` of every file to ``folder``; returns ``file_name`` and ``bytes`` once evaluated."""
    landed = archives.land_files(files.withColumn("file_name", landed_name(F.col("file_name"))), folder)
    return landed.withColumn("file_name", original_name(F.col("file_name")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files, without line ends and blank lines: ``file_name``, ``at`` (ascending within a file) and ``line``."""
    text = spark.read.option("lineSep", "\n").text(folder)
    # Rows are numbered in reading order, and a task reads each block from start to end.
    at = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = text.select(original_name(source_file_name()).alias("file_name"), at.alias("at"), F.regexp_replace("value", r"\r\z", "").alias(LINE))
    return lines.filter(F.trim(LINE) != "")


def data_lines(lines: DataFrame, with_header: DataFrame) -> DataFrame:
    """``lines`` without the first one of every file named in ``with_header``."""
    headers = lines.join(with_header.select("file_name"), "file_name", "left_semi").groupBy("file_name").agg(F.min("at").alias("at"))
    return lines.join(headers, ["file_name", "at"], "left_anti")


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted.

    A field that starts with a double quote ends at the next single one, and
    two stand for one inside; text up to the comma is kept.  Quotes elsewhere
    are plain text.
    """

    def unquoted(field: Column) -> Column:
        inside = F.regexp_extract(field, QUOTED, 1)
        rest = F.substr(field, F.char_length(inside) + 3)
        return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), unquoted)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def order_lines(lines: DataFrame) -> DataFrame:
    """Typed order lines: fields bind by position, missing ones are NULL and those after the ninth ignored."""
    split = lines.select("file_name", split_fields(F.col(LINE)).alias("fields"))
    return split.select("file_name", *[typed_field(name, F.get("fields", F.lit(i))) for i, name in enumerate(ORDER_FIELDS)])
