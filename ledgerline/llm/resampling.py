"""Importance resampling: draw the documents that look most like a target text.

Words and pairs of words are hashed into a fixed number of buckets.  A
bucket's gain is the log ratio of its share in the target to its share in the
documents; a document's weight is the mean gain of its features, read from
one array of gains.  Random noise of the Gumbel distribution is added, so the
highest scores are a sample in proportion to the weights.

The score of the last document drawn is found by bisection: each job counts
exactly how many stored scores reach some thresholds.  Only the drawn rows
are then sorted, over ranges, for their ranks.

Texts that are NULL, empty or without words have no features and the weight
0.  Repeated rows count and are drawn separately.  Rows without an id share
one noise value and lose ties.  Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.keys import assign_keys
from ledgerline.session import materialize

#: Bytes of words in lower case, all others as spaces.  Words are runs of
#: digits, letters a-z and all characters beyond ASCII.
WORDS_ONLY = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Bytes of a text that are split into words at a time.
PIECE = 1_000_000
BUCKETS = 10_000
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: Thresholds counted by one job; 15 halve a range four times.
THRESHOLDS = 15

LAST_ID = 2**63 - 1


def hashed_pieces(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each piece of a UTF-8 ``text`` and the buckets of its words and word pairs."""
    text, start, last = text.translate(WORDS_ONLY), 0, None
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if words:
            single = list(map(crc32, words))
            # A checksum can be continued: a pair starts from that of its first word.
            first, second = (single[:-1], words[1:]) if last is None else ([last, *single[:-1]], words)
            pairs = map(crc32, [b" " + word for word in second], first)
            last = single[-1]
            yield len(words), np.fromiter(chain(single, pairs), np.int64, len(single) + len(second)) % buckets


def bucket_counts(texts: DataFrame, text: str, buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``texts`` fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in hashed_pieces(value.as_py() or b"", buckets):
                    np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = [0] * buckets
    parts = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def feature_gains(documents: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``total``, the sum of the features' gains, of ``doc_id`` and ``text``."""
    table = np.array(gains, np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, value in enumerate(batch.column(1)):
                for words, found in hashed_pieces(value.as_py() or b"", len(table)):
                    sums[:, i] += words, len(found), table[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "total"])

    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "total"))])
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(add_up, schema)


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of the smoothed shares in ``target`` and ``corpus``, per bucket."""
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus, target)]


def importance_scores(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document, all but the id as long."""
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    summed = feature_gains(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), gains)
    # Integer division that rounds down, also below zero.
    weight = F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(F.lit(0)).cast("long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0))))
    return summed.withColumn("weight", weight).withColumn("score", (F.col("weight") + noise).cast("long")).drop("total")


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int | None:
    """The largest threshold that ``wanted`` rows' values reach or exceed; ``None`` if there are fewer rows.

    Every job counts the rows at several thresholds; no row leaves the executors.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if n < wanted or wanted < 1:
        return None
    while low < high:
        step = max(1, -(-(high - low) // (THRESHOLDS + 1)))
        tried = list(range(low + step, high + 1, step))
        counts = rows.agg(*[F.count_if(value >= F.lit(t)) for t in tried]).first()
        reached = [t for t, count in zip(tried, counts) if count >= wanted]
        missed = [t for t, count in zip(tried, counts) if count < wanted]
        low, high = (reached[-1] if reached else low), (missed[0] - 1 if missed else high)
    return low


def draw_highest(scored: DataFrame, percent: int, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1 for the highest score, NULL for rows that are not drawn.

    Drawn are ``percent`` of the documents with ``least_words`` words, rounded
    down; ties go to the smaller ``doc_id``, which must be an integer.
    """
    scored = materialize(scored, "scores")
    eligible = scored.filter(F.col("n_words") >= least_words)
    wanted = eligible.count() * percent // 100
    undrawn = scored.withColumn("rank", F.lit(None).cast("long"))
    score = least_reaching(eligible, F.col("score"), wanted)
    if score is None:
        return undrawn
    above = eligible.filter(F.col("score") > score).count()
    # Smaller ids come first, so the tied rows are searched by the negated id.
    backwards = -F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    last = least_reaching(eligible.filter(F.col("score") == score), backwards, wanted - above)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (backwards >= last)))
    ordered = scored.filter(drawn).withColumns({"_falling": -F.col("score"), "_id": -backwards})
    ranked = assign_keys(ordered, ["_falling", "_id"], "rank").drop("_falling", "_id")
    # Repeated rows can tie to the last; only the wanted number of them is drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(undrawn.filter(~drawn))
