"""Corpus operators on small made-up rows, against direct computation."""

import base64
import hashlib
import random
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import drop_leaking_documents, find_leaks
from ledgerline.llm.html_text import Weights, extract_text, learn_weights, main_text
from ledgerline.llm.mixture import mix_sources, mixed_documents
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.quality import fit_quality
from ledgerline.llm.token_totals import commit_batch, current_totals
from ledgerline.llm.toxicity import fit_toxicity
from ledgerline.llm.warc import base32_sha1, page_records, read_archives, write_archives
from tests.conftest import spark


def test_leaks_equal_brute_force(spark):
    draw = random.Random(1)
    words = lambda n: " ".join(f"v{draw.randrange(30)}" for _ in range(n))
    items = [(1, words(14)), (2, words(10)), (3, "V1 v2, v3"), (4, "v5"), (5, None), (6, "..."), (None, words(12))]
    docs = [(i, f"{words(draw.randrange(9))} {draw.choice(items)[1] or ''} É-{words(draw.randrange(30))}") for i in range(60)] + [(60, None), (61, ""), (None, "v1 v2 v3")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    grams = {}
    for i, t in items:
        w = split(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            grams.setdefault(tuple(w[k : k + 10]), set()).update([] if i is None else [str(i)])
    want = {}
    for i, t in docs:
        w, hit, found = split(t), set(), set()
        for gram, ids in grams.items():
            for k in range(len(w) - len(gram) + 1):
                if tuple(w[k : k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    found |= ids
        want[i] = (len(w), len(hit), sorted(found))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_leaks(df, bench).collect()} == want
    long = [gram for gram in grams if len(gram) == 10]
    leaking = {i for i, t in docs if any(tuple(split(t)[k : k + 10]) in long for k in range(len(split(t))))}
    assert leaking and {r["doc_id"] for r in drop_leaking_documents(df, bench).collect()} == set(want) - leaking
    assert drop_leaking_documents(df, bench.limit(0)).count() == len(docs)


def test_mixture_meets_targets(spark):
    rows = [(i, "a b c d", "big") for i in range(300)] + [(1000 + i, "a b", "small") for i in range(10)] + [(2000, None, None), (2001, "x y z", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df).collect()
    taken = {s: sum(r["taken"] for r in mixed if r["source"] == s) for s in ("big", "small", None)}
    assert taken == {"big": 1200 + 23 - 60 - 9, "small": 60, None: 9}
    assert sum(len(r["text"].split()) for r in mixed_documents(df).collect()) == 1223
    assert mix_sources(df.limit(0)).count() == 0


def test_archives_survive_marks_inside_pages(spark):
    # Pages that hold text which looks like archive records.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, fake), (3, "u", fake * 3 + "end"), (4, "u", "<p>é</p>"), (5, "u", None), (6, "u", ""), (None, "u", "odd")]
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    write_archives(page_records(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), "2024-01-01T00:00:00Z"), folder)
    got = {r["page_id"]: r for r in read_archives(spark, folder).withColumn("digest", base32_sha1(F.col("payload"))).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: None, 4: 1, 5: None, 6: 5, None: None}
    assert all(got[i]["payload"] == (html or "") for i, _, html in pages if i not in (4, 6))
    assert got[3]["digest"] == base64.b32encode(hashlib.sha1((fake * 3 + "end").encode()).digest()).decode()


def test_a_page_may_quote_records_of_its_own_archive(spark):
    # The second page is made up of the first one's record, as it stands in the same file.
    schema, folder = "page_id long, url string, html string", tempfile.mkdtemp(prefix="warc-") + "/archives"
    first = [(1, "u", "<p>one</p>")]
    record = page_records(spark.createDataFrame(first, schema), "2024-01-01T00:00:00Z").first()["value"]
    pages = first + [(2, "u", f"{record}\r\n\r\n{record}\r\n\r\n"), (3, "u", "x" * 3_000_000)] + [(i, "u", f"{record} {i}") for i in range(4, 40)]
    write_archives(page_records(spark.createDataFrame(pages, schema), "2024-01-01T00:00:00Z").coalesce(1), folder)
    assert sorted((r["page_id"], r["payload"]) for r in read_archives(spark, folder).collect()) == [(i, html) for i, _, html in pages]
    write_archives(page_records(spark.createDataFrame([], schema), "2024-01-01T00:00:00Z"), folder + "-empty")
    assert read_archives(spark, folder + "-empty").isEmpty()


def test_pages_do_not_move_to_find_few_copies(spark, tmp_path):
    # Made-up pages, two of them equal.
    spark.createDataFrame([(i, "u", f"<p>{i % 39}</p>") for i in range(40)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages")
    records = page_records(spark.read.parquet(f"{tmp_path}/pages"), "2024-01-01T00:00:00Z")
    assert "Exchange hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    assert records.filter("value like '%WARC-Type: revisit%WARC-Refers-To: <urn:page:0>%'").count() == 1
    assert records.count() == 40


def test_main_text():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
    <main><header><h1>Title &amp; more</h1></header><p>First  <b>bold</b>ly<br>said.<p>Second.<div class="ad-slot">Buy</div><form>Mail</form><p>End</p>
    <section class="comments"><p>Nice!</p></section></main><footer>Foot</footer>"""
    assert main_text(page, Weights()) == "Title & more\n\nFirst boldly said.\n\nSecond.\n\nEnd"
    assert main_text(None, Weights()) == main_text("", Weights()) == ""


def test_names_made_from_headings_and_titles_drop_nothing():
    page = """<main><h1 id="how-search-works">How search works</h1><section id="related-work"><h2 id="related">Related work</h2><p>Much came
    before.</p></section><p>Read <a href="/t" title="the hidden life of trees">about trees</a>.</p><p hidden>Draft</p><p style="color:red; display: none">Old</p>
    <div id="comments-section"><p>First!</p></div></main><article class="comment"><p>Nice words here.</p></article>"""
    assert main_text(page, Weights()) == "How search works\n\nRelated work\n\nMuch came before.\n\nRead about trees."


def test_parts_between_short_paragraphs_cost_nothing(spark):
    menu = '<div class="menu"><ul>' + '<li><a href="/x">Link</a></li>' * 40 + "</ul></div>" + "<div></div>" * 40
    title, end = "How the old harbour town came back to life last spring", "That was all for the year."
    share, advert = '<div class="share"><a>Post</a><a>Mail</a></div>', '<div class="advert"><div><a>Buy</a></div><ul><li>Now</li></ul></div>'
    page = f"<body>{menu}<article><h1>{title}</h1>{share}<p>Boats came first.</p>{advert}<p>{end}</p></article>{menu}</body>"
    weights = learn_weights(spark.createDataFrame([(page,)] * 3, "html string"))
    assert weights.tag("div") == weights.tag("a") == -3.0
    assert main_text(page, weights) == f"{title}\n\nBoats came first.\n\n{end}"


def test_weights_without_labelled_pages(spark):
    pages = spark.createDataFrame([("<p>Just text</p>",), (None,)], "html string")
    weights = learn_weights(pages)
    assert [r[0] for r in pages.select(extract_text(F.col("html"), weights)).collect()] == ["Just text", ""]


def test_neighbours_in_small_tables_are_exact(spark):
    x = np.random.default_rng(3).normal(size=(60, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, x[0].tolist()), (61, None), (62, [0.0] * 6), (63, [float("nan")] * 6), (64, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    full = np.vstack([x, x[:1]])
    for q in (0, 20, 40, 60):
        order = [int(i) for i in np.lexsort((np.arange(61), -np.round(full @ full[q], 12))) if i != q][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == order


def test_token_batches_count_once(spark):
    folder = tempfile.mkdtemp(prefix="totals-") + "/deltas"
    batch = lambda n, t: spark.createDataFrame([("s", None, "v", n, t)], "source string, lang string, version string, documents long, tokens long")
    for name, n, t in [("a", 3, 30), ("b", -1, -4), ("a", 3, 30)]:
        commit_batch(batch(n, t), folder, name)
    assert [tuple(r) for r in current_totals(spark, folder).collect()] == [("s", None, "v", 2, 26)]


def test_first_attempt_of_a_token_batch_counts(spark):
    folder = tempfile.mkdtemp(prefix="totals-") + "/deltas"
    for n in range(1, 13):
        commit_batch(spark.createDataFrame([("s", "en", "v", n, 10 * n)], "source string, lang string, version string, documents long, tokens long"), folder, "a")
    assert [tuple(r) for r in current_totals(spark, folder).collect()] == [("s", "en", "v", 1, 10)]


def test_classifiers_learn_and_take_odd_rows(spark):
    draw = random.Random(5)
    prose = lambda: " ".join("".join(draw.choice("aeinrst") for _ in range(draw.randrange(2, 8))) for _ in range(60)) + "."
    docs, labels = [], []
    for i in range(400):
        bad, rude = i % 4 == 0, i % 5 == 0
        docs.append((i, ("%%% ### !!! " * 30 if bad else "") + prose() + (" grumblefoo" * 3 if rude else ""), "x"))
        labels.append((i, int(not bad), int(rude)))
    docs += [(900, None, "x"), (901, "", "x")]
    df, marks = spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for fit, label in ((fit_quality, 1), (fit_toxicity, 2)):
        got = {r["doc_id"]: r["_s"] for r in fit(df, marks, allowed=F.col("doc_id") % 3 != 1).score(df, output="_s").collect()}
        assert all(0 <= v <= 1 for v in got.values()) and len(got) == 402
        held = [(got[m[0]] >= 0.5) == bool(m[label]) for m in labels if m[0] % 3 == 1]
        assert sum(held) / len(held) > 0.95
        assert fit(df, marks.limit(0)).score(df).count() == 402
