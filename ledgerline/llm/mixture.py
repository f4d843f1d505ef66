"""Mixing sources to target weights.

Every document gets a hash-random key.  Within its source, documents are
taken in the order of that key until the source's word budget is spent; a
budget above the source's size repeats the source in whole epochs first.
Running word totals come from a range sort and per-partition sums, so no
source is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import word_count
from ledgerline.session import materialize

PIECE = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words) from ``source``, ``source_size``.

    Sources in code-point order, NULL last, take ``weights`` in turn.  All
    words are shared out by weight; a target stops at ``most`` times its
    source's size and the excess goes to the others by weight.  One row per
    source goes in and out.
    """
    everything = Window.partitionBy(F.lit(0))
    named = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * most
    shared = sizes.withColumn("weight", weight).withColumn("limit", cap / F.col("weight"))
    # Sources reach their cap in the order of ``limit``: the level of words per unit of weight at which they do.
    order = Window.partitionBy(F.lit(0)).orderBy("limit", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = shared.withColumn("level", level).withColumn("rank", F.row_number().over(order))
    free = F.col("level") <= F.col("limit")
    final = F.min(F.when(free, F.struct("rank", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(cap.cast("double"), F.coalesce(final, F.col("limit")) * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``text_key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``taken`` (words that the mix takes, repeats counted).

    A source's taken words equal its target, rounded down; the document at
    the cut is taken in part.  NULL and empty texts have size 0.  The order
    depends on ids, texts and ``seed`` only, so reruns agree; rows alike in
    id and text are interchangeable.
    """
    sized = documents.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("_key")
    )
    # The layout is written once: later steps refer to its partitions.
    placed = sized.repartitionByRange("source", "_key", "doc_id").withColumn("_part", F.spark_partition_id())
    placed = materialize(placed, "mixture")
    sums = materialize(placed.groupBy("source", "_part").agg(F.sum("size").alias("words")), "mixture-sums")  # a row per source and partition that it touches
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_source"), F.col("_part").alias("_at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.join(targets.withColumnRenamed("source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    running = Window.partitionBy("_part", "source").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_until", F.sum("size").over(running))
    joined = summed.join(offsets, (F.col("_part") == F.col("_at")) & F.col("source").eqNullSafe(F.col("_source")))
    start = F.col("_offset") + F.col("_until") - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return joined.select("doc_id", "text_key", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The beginning of ``text`` up to its ``count``-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, PIECE), F.lit(1), count.cast("int")), "")


def mixed_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with ``copy`` (from 1) added.

    The document at a source's cut appears with the beginning of its text.
    Documents of which nothing is taken are left out.  Rows alike in id and
    text share evenly what is taken of them.  A column ``copy`` that the
    documents have themselves stays as it is.
    """
    mixed = mix_sources(documents, doc_id, text, source, weights, most, seed).filter("size > 0")
    shares = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("size").alias("_size")).agg(F.floor(F.avg("taken")).alias("_taken")).filter("_taken > 0")
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text_key"))
    copies = documents.join(shares, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"))
    cut = F.when(words < F.col("_size"), first_words(F.col(text), words)).otherwise(F.col(text))
    mix = copies.withColumn(text, cut).drop("_id", "_text_key", "_size", "_taken")
    return mix.drop("_copy") if "copy" in documents.columns else mix.withColumnRenamed("_copy", "copy")
