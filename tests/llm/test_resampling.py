"""Importance resampling against a plain computation of every score."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerline.llm.resampling import LEAST_WORDS, draw_highest, importance_scores, least_reaching

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string"


def buckets(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in features]


def expected(documents, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s_all, t_all = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    rows, long_enough = [], []
    for doc_id, text in documents:
        n_words, features = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score))
        if n_words >= LEAST_WORDS:
            long_enough.append(rows[-1])
    best = sorted(long_enough, key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))[: len(long_enough) * percent // 100]
    return rows, best


def test_scores_and_ranks_match_a_plain_computation(spark):
    words = "alpha Beta gamma délta 12 omega ÉTA kappa".split()
    documents = [(i, " ".join(words[(i * j + j * j) % 8] for j in range(15 + i % 20))) for i in range(300)]
    # Odd rows: no text, no words, a very long text, no id, and rows that repeat.
    documents += [(1000, None), (1001, ""), (1002, "!? --"), (1003, "long text " * 250_000), (None, "beta gamma " * 20), *documents[:40], *documents[:40]]
    target = ["beta gamma délta beta gamma", None, "omega"]
    scored = importance_scores(spark.createDataFrame([(*d, "clash") for d in documents], SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"))
    got = draw_highest(scored, 25).collect()
    rows, best = expected(documents, target, 25)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(rows)
    drawn = sorted((r for r in got if r.rank is not None), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, len(best) + 1))
    assert [(r.doc_id, r.score) for r in drawn] == [(b[0], b[3]) for b in best]


def test_repeated_rows_at_the_cutoff_are_drawn_up_to_the_share(spark):
    text = "same words again and again " * 5
    scored = importance_scores(spark.createDataFrame([(5, text, "")] * 10, SCHEMA), spark.createDataFrame([], "text string"))
    assert sorted(r.rank for r in draw_highest(scored, 30).collect() if r.rank) == [1, 2, 3]


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_highest(importance_scores(none, none), 25).collect() == []


def test_threshold_search_counts_ties(spark):
    rows = spark.createDataFrame([(v,) for v in [5, 5, 5, 3, -900, 70]], "v long")
    assert [least_reaching(rows, rows.v, n) for n in range(8)] == [None, 70, 5, 5, 5, 3, -900, None]
