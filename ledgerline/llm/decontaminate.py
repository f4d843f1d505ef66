"""Benchmark decontamination: find and remove passages of test items.

The benchmark's word windows form a small lookup table.  A window of
``length`` words that occurs in a document covers one of the document's
aligned blocks of about half that length, so one scan hashes only those
blocks and looks them up; the few blocks that occur in the benchmark are
then widened and compared word by word.  Hits and one row per document are
all that is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import lower_ascii

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Largest number of distinct benchmark windows sent to every executor; a larger set is joined by shuffle.
BROADCAST_WINDOWS = 500_000


def benchmark_words(text: Column) -> Column:
    """Words of ``text`` (letters, digits and non-ASCII characters), A-Z lowered."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _block(length: int) -> int:
    """Longest block such that every window of ``length`` words holds an aligned one."""
    return (length + 1) // 2


def _blocks(words: Column, length: int) -> Column:
    """Aligned blocks of ``words``: hash, number of words before the context, and the
    context (all words of the windows that hold the block)."""
    size = _block(length)
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(size))).otherwise(F.array().cast("array<int>"))

    def block(i):
        low = F.greatest(i + size - length, F.lit(1))
        return F.struct(
            F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, size)).alias("key"), (low - 1).alias("before"), F.slice(words, low, i + length - low).alias("context")
        )

    return F.transform(starts, block)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per distinct window: ``gram`` (its words) and ``items`` (ids as strings, sorted).

    An item shorter than ``window`` words is one window; an item without
    words has none.  An item without an id has windows but is not listed.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), benchmark_words(F.col(text)).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    grams = items.select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("gram"))
    return grams.groupBy("gram").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _covered(hits: Column) -> Column:
    """Spans (first, last word) that merge overlapping or touching hits."""
    empty = F.array().cast("array<struct<first:int,last:int>>")

    def add(spans, hit):
        last = F.element_at(spans, -1)
        end = hit["at"] + hit["length"] - 1
        joined = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["first"].alias("first"), F.greatest(last["last"], end).alias("last"))))
        fresh = F.concat(spans, F.array(F.struct(hit["at"].alias("first"), end.alias("last"))))
        return F.when((F.size(spans) > 0) & (hit["at"] <= F.try_element_at(spans, F.lit(-1))["last"] + 1), joined).otherwise(fresh)

    return F.aggregate(F.sort_array(hits), empty, add)


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``documents``: where it repeats benchmark windows.

    Columns: ``doc_id``, ``text_key`` (hash of the text),
    ``n_words``, ``spans`` (array of first and last word, from 1),
    ``n_hit`` (words inside spans) and ``items`` (benchmark ids with a window
    in the document, sorted as strings).  NULL and empty texts have no words
    and no spans.  Repeated rows are reported once each.
    """
    grams = benchmark_windows(benchmark, text=text, window=window)
    sizes = grams.groupBy(F.size("gram").alias("length")).count().collect()  # at most ``window`` rows
    small = sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS
    send = F.broadcast if small else lambda df: df
    anchors = [
        grams.filter(F.size("gram") == n).select(F.lit(n).alias("length"), F.explode(F.transform(F.sequence(F.lit(1), F.lit(n - _block(n) + 1)), lambda i: F.xxhash64(F.slice("gram", i, _block(n))))).alias("key"))
        for n in (r["length"] for r in sizes)
    ]

    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), benchmark_words(F.col(text)).alias("w"))
    none = F.lit(None)
    head = F.array(F.struct(F.lit(0).alias("length"), none.cast("long").alias("key"), none.cast("int").alias("before"), none.cast("array<string>").alias("context")))
    found = docs.select("row", "doc_id", "text_key", F.size("w").cast("long").alias("n_words"), F.inline(F.concat(head, *(_blocks(F.col("w"), r["length"]) for r in sizes))))
    if anchors:
        found = found.join(send(reduce(DataFrame.union, anchors).distinct().withColumn("known", F.lit(True))), ["length", "key"], "left").filter((F.col("length") == 0) | F.col("known"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("context") - F.col("length") + 1), lambda i: F.struct((F.col("before") + i).alias("at"), F.slice("context", i, F.col("length")).alias("gram"))
    )
    windows = F.when((F.col("length") > 0) & (F.size("context") >= F.col("length")), windows).otherwise(F.array(F.struct(F.lit(0).alias("at"), none.cast("array<string>").alias("gram"))))
    hits = found.select("row", "doc_id", "text_key", "n_words", "length", F.inline(windows)).join(send(grams), "gram", "left").filter((F.col("length") == 0) | F.col("items").isNotNull())
    per_doc = hits.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("text_key").alias("text_key"),
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("length") > 0, F.struct("at", "length"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    spans = per_doc.withColumn("spans", _covered(F.col("hits")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return spans.select("doc_id", "text_key", "n_words", "spans", n_hit.alias("n_hit"), F.sort_array("items").alias("items"))


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``documents`` without the rows that repeat ``window`` words of a benchmark item; columns and other rows stay as they are.

    Shorter items are common phrases or single words, which clean documents hold too.
    """
    benchmark = benchmark.filter(F.size(benchmark_words(F.col(text))) >= window)
    leaks = find_leaks(documents, benchmark, doc_id, text, window).filter("n_hit > 0").select(F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_text"))
    same = F.col(doc_id).eqNullSafe(F.col("_leak_id")) & (F.xxhash64(text) == F.col("_leak_text"))
    return documents.join(leaks, same, "left_anti")
