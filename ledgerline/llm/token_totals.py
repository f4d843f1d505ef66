"""Token totals per source, language and tokenizer version, kept by deltas.

A batch of changes is reduced to signed sums: added documents count up,
removed ones down, and a revised document is removed as it was and added as
it is.  Totals are the sum of all batches, so old documents are never
counted again.  Committing a batch twice, or from two runs at once, changes
nothing.
"""

from __future__ import annotations

import base64
import re
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits text before byte pairs are merged; belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it, and the length from which a run of it is encoded by itself.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONGEST_BLANK = 10_000
GROUP = ["source", "lang", "version"]


def count_tokens(encoding, text: str, longest_blank: int = LONGEST_BLANK) -> int:
    """Number of tokens of ``text``, whatever its length.

    The tokenizer's pattern matcher gives up on very long white space, which
    is one piece up to the character before the next word.  Such pieces are
    encoded by themselves, and the texts between them as usual."""
    total, start = 0, 0
    for run in re.finditer(f"{BLANK}{{{longest_blank},}}", text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[start : run.start()]))
        total += len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_counter(rank_file: str):
    """A function of a text column that counts byte-pair tokens by the ranks in ``rank_file``.

    The file is read here and travels with the tasks.  NULL has no tokens.
    """
    with open(rank_file, "rb") as f:
        content = f.read()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in texts:
            yield pd.Series([count_tokens(encoding, t) if t else 0 for t in batch], dtype="int64")

    return count


def signed_totals(changes: DataFrame, rank_file: str, version: str) -> DataFrame:
    """``source``, ``lang``, ``version``, ``documents`` and ``tokens`` by which ``changes`` move the totals.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign`` (1 for a
    document that is added, -1 for one that is removed).  NULL sources and
    languages form groups of their own.
    """
    counted = changes.select("source", "lang", F.lit(version).alias("version"), "sign", token_counter(rank_file)(F.col("text")).alias("n"))
    return counted.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n")).cast("long").alias("tokens"))


def commit_batch(totals: DataFrame, folder: str, batch: str) -> None:
    """Add the signed totals of ``batch`` to the table in ``folder``.

    One task writes one file, which appears whole or not at all.  Each
    attempt is marked with its time; readers use the first of every batch.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    marked = totals.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "documents", "tokens")
    marked.coalesce(1).write.mode("append").parquet(folder)


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of all committed batches, one row per source, language and version."""
    deltas = spark.read.parquet(folder)
    used = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    kept = deltas.join(used, ["batch", "attempt"], "left_semi")
    return kept.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 or tokens != 0")
