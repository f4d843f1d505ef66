"""The ready-made corpus queries over whole tables, against direct computation in Python."""

import base64
import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from ledgerline.llm import queries
from tests.conftest import data_dir, spark

SMALL, LARGER = "sf0.001", "sf0.01"


def rows(spark, name, size=SMALL):
    return queries.table(spark, data_dir(size), name).collect()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mixture_meets_every_target(spark):
    held = {}
    for r in rows(spark, "documents"):
        held[r["source"]] = held.get(r["source"], 0) + len(words(r["text"]))
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_sources = {}, sum(held.values()), set(held)
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * held[s]}
        target |= {s: 3 * held[s] for s in full} if full else share
        left -= sum(3 * held[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = dict.fromkeys(held, 0)
    for r in queries.source_mixture(spark, data_dir(SMALL)).collect():
        assert r["source_size"] == held[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert taken == pytest.approx(target, abs=1)


def test_archive_records_carry_every_page(spark):
    first, want = {}, {}
    for r in sorted(rows(spark, "pages"), key=lambda r: r["page_id"]):
        page = (r["html"] or "").encode()
        original = first.setdefault(page, r["page_id"])
        kind = ("response", None) if original == r["page_id"] else ("revisit", original)
        want[r["page_id"]] = (len(page), base64.b32encode(hashlib.sha1(page).digest()).decode(), *kind)
    got = queries.warc_archive(spark, data_dir(SMALL)).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("query, label, parts, remainder, least", [(queries.toxicity, "toxic", 3, 1, 0.7), (queries.quality, "quality", 5, 0, 0.3)])
def test_scores_hold_on_labels_that_were_held_out(spark, query, label, parts, remainder, least):
    marks = {r["doc_id"]: r[label] for r in rows(spark, "labels", LARGER)}
    got = query(spark, data_dir(LARGER)).collect()
    assert len(got) == len(rows(spark, "documents", LARGER))
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == remainder)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= least)
    held = [(r["score"], marks[r["doc_id"]]) for r in got if r["held_out"] and marks.get(r["doc_id"]) is not None]
    yes, no = ([s for s, m in held if m == k] for k in (1, 0))
    assert yes and no
    # How often a document with label 1 scores above one with label 0.
    assert sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / len(yes) / len(no) > 0.85


def test_pipeline_stages_hand_on_what_they_keep(spark):
    docs = queries.table(spark, data_dir(SMALL), "documents")
    kept, columns = {r["doc_id"] for r in docs.collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, data_dir(SMALL)), "stage-test")
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert ids and set(ids) <= kept, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and len(ids) == len(set(ids)), name
            assert all(r["n_chars"] == len(r["text"] or "") for r in docs.collect()), name
        kept = set(ids)
    row = lambda r: (r["doc_id"], r["text"] or "")
    assert sorted(map(row, corpus_pipeline.run(spark, data_dir(SMALL)).collect())) == sorted(map(row, docs.collect()))
