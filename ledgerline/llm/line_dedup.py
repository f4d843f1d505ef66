"""Removal of passages that repeat anywhere in the corpus.

Texts are cut into lines, long lines also into clauses.  Runs of three
consecutive lines are hashed, and of more where lines are short; a run that
occurs more than once keeps its first occurrence, and all lines covered by
later ones are removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.session import materialize

#: After these a line or clause ends.
ENDS = ("\n", ". ", ", ", "; ", ": ", "! ", "? ", "。", "！", "？", "，", "；")
#: Set between lines to split them; a text that holds this non-character itself is split by pattern instead.
MARK = "\uffff"
WINDOW = 3
#: Passages with fewer characters than this are common phrases, not copies; runs of short lines go on until they have as many.
MIN_CHARS = 40


def _marked(text: Column) -> Column:
    return reduce(lambda t, end: F.replace(t, F.lit(end), F.lit(end + MARK)), ENDS, text)


def lines(text: Column) -> Column:
    """The lines of ``text``; joined together they give ``text`` again."""
    text = F.coalesce(text, F.lit(""))
    pattern = "(?<=" + "|".join(re.escape(end) for end in ENDS) + ")"
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, pattern)).otherwise(F.split(_marked(text), MARK))


def _chars(line: Column) -> Column:
    """Length of ``line`` with the blank that ends it, also where the text stops before that."""
    return F.greatest(F.length(line), F.length(F.rtrim(F.replace(line, F.lit("\n"), F.lit(" ")))) + 1)


def _reach(chars: Column, first: Column, step: int, min_chars: int) -> Column:
    """How many lines a run needs that starts at line ``first`` (from 1) and goes on, or back if ``step`` is -1; NULL if the text ends before."""
    # Few lines are nearly always enough; adding them up directly is much cheaper than the fold.
    totals = list(accumulate(F.get(chars, first - 1 + step * k) for k in range(WINDOW + 5)))
    most = max(WINDOW, min_chars)  # no line is shorter than one character
    ahead = F.slice(chars, first, F.lit(most)) if step > 0 else F.reverse(F.slice(chars, F.greatest(first - most + 1, F.lit(1)), F.least(first, F.lit(most))))
    enough = lambda run: (run["n"] >= WINDOW) & (run["chars"] >= min_chars)
    add = lambda run, c: F.when(enough(run), run).otherwise(F.struct((run["n"] + 1).alias("n"), (run["chars"] + c).alias("chars")))
    counted = F.aggregate(ahead, F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars")), add, lambda run: F.when(enough(run), run["n"]))
    few = reduce(lambda case, n: case.when(totals[n - 1] >= min_chars, n), range(WINDOW, len(totals) + 1), F)
    return few.otherwise(counted)


def _runs(documents: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_lines`` and ``keys``: hashes of the shortest runs that start at each line, then of those that end at each line.

    A run has at least ``WINDOW`` lines and ``min_chars`` characters.  Where
    the text has none the hash is NULL, and so it is for a run that ends at
    a line and is among those by start already.
    """
    # A passage may end its line in one place and go on in another.
    key = lambda x: F.xxhash64(F.trim(F.replace(x, F.lit("\n"), F.lit(" "))))
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), lines(F.col(text)).alias("lines"))
    rows = rows.select("doc_id", "text_key", F.transform("lines", key).alias("hashes"), F.transform("lines", _chars).alias("chars"))
    hashes, chars = F.col("hashes"), F.col("chars")

    def onward(i):
        n = _reach(chars, i, 1, min_chars)
        return F.transform(F.array(n), lambda n: F.when(n.isNotNull(), F.xxhash64(F.slice(hashes, i, n))))[0]

    def back(i):
        def key(n):
            # Without its last line a run by start would be too short.
            shorter = F.aggregate(F.slice(chars, i - n + 1, n - 1), F.lit(0), lambda a, c: a + c)
            return F.when((n > WINDOW) & (shorter >= min_chars), F.xxhash64(F.slice(hashes, i - n + 1, n)))

        return F.transform(F.array(_reach(chars, i, -1, min_chars)), key)[0]

    places = lambda low: F.sequence(F.lit(low), F.size("chars") - WINDOW + low)
    keys = F.concat(F.transform(places(1), onward), F.transform(places(WINDOW), back))
    return rows.select("doc_id", "text_key", F.size("chars").cast("long").alias("n_lines"), F.when(F.size("chars") >= WINDOW, keys).alias("keys"))


def _run_at(chars: Column, place: Column, min_chars: int) -> Column:
    """Numbers of the lines in the run whose hash is at ``place`` (from 1) among the keys of a text."""
    by_start = F.size(chars) - WINDOW + 1
    last = place - by_start + WINDOW - 1
    onward = F.sequence(place, place + _reach(chars, place, 1, min_chars) - 1)
    return F.when(place <= by_start, onward).otherwise(F.sequence(last - _reach(chars, last, -1, min_chars) + 1, last))


def _places(stored: DataFrame) -> tuple[Callable[[Column], Column], int | Decimal]:
    """How document ids are ordered, and the number of places that each document gets.

    Order and position make one number.  It is a long where the ids allow,
    which keeps the shuffles small, and a decimal otherwise.
    """
    most = 10**9
    if isinstance(stored.schema["doc_id"].dataType, IntegralType):
        low, high, size = stored.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.size("keys"))).first()
        if high is None or (low >= 0 and (high + 2) * (size + 1) < 2**62):
            last = (high or 0) + 1
            return lambda c: F.coalesce(c.cast("long"), F.lit(last).cast("long")), (size or 0) + 1
        return lambda c: F.coalesce(c.cast("long"), F.xxhash64(c)).cast("decimal(20,0)"), Decimal(most)
    return lambda c: F.xxhash64(c).cast("decimal(20,0)"), Decimal(most)


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, counts: bool = True) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; adds ``n_lines`` and ``n_removed`` if ``counts``.

    Occurrences are ordered by document id (NULL last) and position; ids
    that are not whole numbers by their hash.  Rows that share an id count
    as one document.  Texts of fewer than three lines, empty and NULL texts
    stay as they are.
    """
    stored = materialize(_runs(documents, doc_id, text, min_chars), "line-runs")
    order, size = _places(stored)
    runs = stored.select("text_key", order(F.col("doc_id")).alias("order"), F.posexplode("keys").alias("before", "key")).filter("key is not null")
    runs = runs.select("key", "text_key", (F.col("order") * F.lit(size) + F.col("before")).alias("place"))
    counted = runs.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    later = runs.join(counted.filter("first < last").select("key", "first"), "key").filter("place > first")
    before = F.pmod("place", F.lit(size))
    starts = later.select(F.call_function("div", F.col("place") - before, F.lit(size)).alias("_order"), F.col("text_key").alias("_text_key"), (before.cast("int") + 1).alias("start"))
    if counts:
        starts = starts.unionByName(stored.select(order(F.col("doc_id")).cast("long").alias("_order"), F.col("text_key").alias("_text_key"), F.col("n_lines").alias("_n_lines")), True)
    starts = starts.groupBy("_order", "_text_key").agg(F.collect_set("start").alias("_starts"), *([F.max("_n_lines").alias("_n_lines")] if counts else []))
    same = (order(F.col(doc_id)).cast("long") == F.col("_order")) & (F.xxhash64(text) == F.col("_text_key"))
    changed = F.size("_starts") > 0
    # Only texts that lose something are split into lines again.
    joined = documents.join(starts, same, "left").withColumn("_lines", F.when(changed, lines(F.col(text))))
    joined = joined.withColumn("_chars", F.transform("_lines", _chars))
    covered = F.array_distinct(F.flatten(F.transform("_starts", lambda i: _run_at(F.col("_chars"), i, min_chars))))
    kept = F.array_except(F.sequence(F.lit(1), F.size("_lines")), "_covered")
    out = {text: F.when(changed, F.array_join(F.transform(kept, lambda i: F.element_at("_lines", i)), "")).otherwise(F.col(text))}
    if counts:
        out |= {"n_lines": F.col("_n_lines"), "n_removed": F.when(changed, F.size("_covered")).otherwise(0).cast("long")}
    return joined.withColumn("_covered", covered).withColumns(out).drop("_order", "_text_key", "_starts", "_lines", "_chars", "_covered", "_n_lines")
