"""Toxicity scores: gradient-boosted trees over dense text features.

The lexicon is learned from the labelled sample: words, and beginnings of
words (which cover inflected and compounded forms), that occur almost only
in toxic documents.  Trees over lexicon density, closeness to second-person
words, capitals, punctuation and obfuscated spellings give a raw score, and
an isotonic fit turns it into a share of toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import calibrated, fit_calibration, training_rows
from ledgerline.session import materialize

#: Lengths of word beginnings that may enter the lexicon.
STEMS = (3, 4, 5, 6)
LEXICON_TERMS = 5_000
#: A term needs this share of toxic documents among those that hold it, after adding one clean document.
PRECISION = 0.7
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes tus".split())
NEAR = 5
#: Characters that stand for letters in obfuscated spellings.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_]+(?:[@$!*.\-_][^\W_]+)*[@$]?")
_ODD = re.compile(r"[^\W\d_][\d@$!*.\-_]+[^\W\d_]")


def terms(word: str) -> list[str]:
    """A word as lexicon entries: itself, and its beginnings marked by ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def plain(word: str) -> str:
    """``word`` with look-alike characters and inserted marks undone."""
    return re.sub(r"[*.\-_]", "", word.translate(LOOKALIKES)) if _ODD.search(word) else word


def features(text: str, lexicon: dict[str, float], score_of: dict[str, float]) -> list[float]:
    """Dense features of one text; ``score_of`` remembers words between calls."""
    words = _WORD.findall(text.lower())
    n = max(1, len(words))
    hits, hidden = [], 0
    for i, word in enumerate(words):
        found = score_of.get(word)
        if found is None:
            found = max((lexicon.get(t, 0.0) for t in terms(plain(word))), default=0.0)
            if len(score_of) < 500_000:
                score_of[word] = found
        if found:
            hits.append((i, found))
            hidden += plain(word) != word
    near = 0
    for i, _ in hits[:]:
        near += any(w in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1])
    upper = sum(map(str.isupper, text)) if len(text) < 2000 else sum(c.isupper() for c in text)
    marks = text.count("!") + text.count("?")
    weights = [w for _, w in hits]
    return [
        len(hits) / n,
        float(len(hits)),
        sum(weights) / n**0.5,
        max(weights, default=0.0),
        float(len({words[i] for i, _ in hits})),
        near / n,
        upper / max(1, len(text)),
        marks / n,
        hidden / n,
        float(np.log1p(len(words))),
    ]


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic: Counter = Counter()
    clean: Counter = Counter()
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"]):
            found = {t for w in set(_WORD.findall(text.lower())) for t in terms(plain(w))}
            (toxic if label else clean).update(found)
    known = list(toxic.keys() | clean.keys())
    for start in range(0, len(known), 100_000):
        part = known[start : start + 100_000]
        yield pd.DataFrame({"term": pd.Series(part, dtype=object), "toxic": [toxic[t] for t in part], "clean": [clean[t] for t in part]})


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """At most ``LEXICON_TERMS`` terms with the share of toxic documents among those that hold them."""
    counts = sample.mapInPandas(_term_counts, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    best = counts.filter(F.col("toxic") >= 3).withColumn("share", share).filter(F.col("share") >= PRECISION).orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS)
    return {r["term"]: r["share"] for r in best.collect()}


class ToxicityModel:
    """A fitted scorer: ``score(documents)`` adds a column between 0 and 1."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def vector(self, text: Column) -> Column:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            seen: dict[str, float] = {}
            for batch in texts:
                yield pd.Series([features(t or "", lexicon, seen) for t in batch])

        return array_to_vector(run(text))

    def raw(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the trees' share for label 1 as ``_raw`` in place of the features ``_features``."""
        if self.trees is None:
            return rows.withColumn("_raw", F.lit(0.0)).drop("_features")
        scored = self.trees.transform(rows)
        return scored.withColumn("_raw", vector_to_array("_share")[1]).drop("_features", "_margin", "_share", "_class")

    def score(self, documents: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        return calibrated(self.raw(documents.withColumn("_features", self.vector(F.col(text)))), self.calibration, "_raw", output)


def fit_toxicity(documents: DataFrame, labels: DataFrame, allowed: Column | None = None, label: str = "toxic", rounds: int = 12, depth: int = 3, **columns) -> ToxicityModel:
    """Fit on the labelled rows that ``allowed`` (a condition on ``labels``) admits.

    NULL texts count as empty ones, which have a score too.  With a single
    class among the labels every document gets that class's share.
    """
    sample = materialize(training_rows(documents, labels, label, allowed, **columns), "toxicity-sample")
    model = ToxicityModel(learn_lexicon(sample.filter("not calibrate")))
    rows = materialize(sample.select(model.vector(F.col("text")).alias("_features"), "label", "calibrate"), "toxicity-training")
    fitting = rows.filter("not calibrate")
    if fitting.select("label").distinct().count() == 2:
        trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=5)
        model.trees = trees.fit(fitting.coalesce(8)).setProbabilityCol("_share").setRawPredictionCol("_margin")
    model.calibration = fit_calibration(model.raw(rows.filter("calibrate")), "_raw")
    return model
