"""WARC archives of web pages, written and read by Spark.

Reading splits the files at every record mark, wherever tasks cut them.
Page content can hold the same mark, so each piece only claims to be a
record: its header's length names the offset at which the next one must
start.  From the first record of a file, pointer jumping follows this chain
and so tells true records from marks inside content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

MARK = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
#: What names the text after a record mark.
TEXT = ["file", "hash", "bytes"]
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in RFC 4648 base 32."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """One WARC record per row of ``pages`` as text, in the column ``value``.

    Of pages with equal content of at least ``least_bytes`` bytes, the one
    with the smallest id is stored and the others refer to it.  NULL content
    is empty.  A page without an id is always stored.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    known = rows.filter(F.col("id").isNotNull() & (F.octet_length("payload") >= least_bytes)).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Written first, so that Spark knows the size of the list: a short one is sent to the pages, which then do not move.
    repeated = materialize(known.filter("first < last").select("digest", "first"), "warc-repeated")
    rows = rows.join(repeated, "digest", "left")
    again = F.coalesce((F.col("id") != F.col("first")) & (F.octet_length("payload") >= least_bytes), F.lit(False))
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP), "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(F.lit(MARK), header, F.lit(BLANK), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as uncompressed WARC files, one per task."""
    records.write.option("lineSep", BLANK).text(folder)


def _pieces(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The places of all texts after a record mark, and those texts.

    Places have ``file``, ``at`` (byte offset), ``next`` (where the next
    record's text must start), ``whole`` (nothing but the next record follows)
    and the columns ``TEXT``, which name the text.  They are stored without
    it; the archives are read again for the texts, which so need not move.
    """
    raw = spark.read.option("lineSep", MARK).text(folder)
    size = F.octet_length("value").cast("long") + len(MARK)
    texts = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.xxhash64("value").alias("hash"), size.alias("bytes"), "value")
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:\s*(\d{1,18})\s*$", 1).try_cast("long")
    stored = materialize(texts.select(*TEXT, "split", F.monotonically_increasing_id().alias("row"), (F.octet_length(head) + len(BLANK)).alias("head"), length.alias("length")), "warc-pieces")
    splits = stored.groupBy("file", "split").agg(F.sum("bytes").alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    places = stored.withColumn("before", F.sum("bytes").over(within) - F.col("bytes")).join(starts, ["file", "split"])
    at = F.col("start") + F.col("before")
    following = at + F.col("head") + F.col("length") + len(BLANK) + len(MARK)
    placed = places.select(*TEXT, at.alias("at"), following.alias("next"), (following == at + F.col("bytes")).alias("whole"))
    return materialize(placed, "warc-places"), texts.select(*TEXT, "value")


def _reachable(places: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the records on the chain that starts with each file's first record."""
    claims = places.filter("at > 0 and next is not null").select("file", "at", "next")
    reached = claims.filter(F.col("at") == len(MARK)).select("file", "at")
    jump = claims
    while True:
        # After k rounds ``jump`` spans 2**k records and ``reached`` holds the first 2**k of every file.
        step = reached.join(jump, ["file", "at"]).select("file", F.col("next").alias("at"))
        grown = materialize(reached.union(step.join(claims.select("file", "at"), ["file", "at"], "left_semi")).distinct(), "warc-reached")
        if grown.count() == reached.count():
            return grown
        reached = grown
        jump = materialize(jump.join(jump.select("file", F.col("at").alias("next"), F.col("next").alias("_beyond")), ["file", "next"]).select("file", "at", F.col("_beyond").alias("next")), "warc-jump")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` of every record.

    ``payload`` is NULL for records that refer to another.  Files that do not
    start with a record, and anything after a broken record, are left out.
    """
    places, texts = _pieces(spark, folder)
    places = materialize(places.join(_reachable(places).withColumn("record", F.lit(True)), ["file", "at"], "left"), "warc-records")
    # Nearly every text is one whole record.  The others are parts of a record whose content holds marks, or belong to none.
    others = materialize(places.filter("not coalesce(record and whole, false)"), "warc-parts")
    named = others.select(*TEXT).distinct()
    whole = texts.join(named, TEXT, "left_anti").select("value")
    part_texts = materialize(texts.join(named, TEXT, "left_semi").dropDuplicates(TEXT), "warc-part-texts")
    # A record may also read like a part of another one, a page that quotes it.
    quoted = places.filter("record and whole").join(part_texts, TEXT).select("value")
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.last(F.when(F.col("record"), F.struct("at", "next")), ignorenulls=True).over(so_far)
    parts = others.withColumn("begun", begun).filter("at < begun.next").join(part_texts, TEXT)
    joined = parts.groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts")).select(F.array_join("parts.value", MARK).alias("value"))
    text = whole.union(quoted).union(joined)
    head = text.select("value", F.substring_index("value", BLANK, 1).alias("head"))
    field = lambda name, pattern: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))
    return head.withColumn("content", F.expr("substring(value, length(head) + 5, length(value) - length(head) - 8)")).select(
        field("WARC-Record-ID", "<urn:page:(\\d*)>").try_cast("long").alias("page_id"),
        field("WARC-Target-URI", "(.*?)").alias("url"),
        field("WARC-Type", "(\\w+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(\\d+)>").try_cast("long").alias("refers_to"),
        F.when(F.length("content") > 0, F.expr("substr(content, instr(content, '\\r\\n\\r\\n') + 4)")).alias("payload"),
    )
