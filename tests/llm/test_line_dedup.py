"""Repeated passages are removed wherever they come again."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.line_dedup import lines, remove_repeated_lines
from tests.conftest import spark

PASSAGE = "The harbour was closed for repairs. Boats waited outside the wall, and nobody knew for how long."
TEXTS = [
    (4, "Another opening line stands here.\n" + PASSAGE + "\nAnd another end."),
    (1, "First of all some words.\n" + PASSAGE),
    (2, PASSAGE + " " + PASSAGE),
    (3, None),
    (5, ""),
    (6, "One line only"),
    (None, PASSAGE),
    (7, "A mark ￿ inside. " + PASSAGE),
]


def results(spark, rows, kind):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], f"doc_id {kind}, text string, n_lines string")
    return {(r["doc_id"], t): r["text"] for r, t in zip(remove_repeated_lines(df, counts=False).orderBy("doc_id").collect(), sorted_texts(rows))}


def sorted_texts(rows):
    return [t for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0]))]


def test_later_occurrences_go(spark):
    got = {k[0]: v for k, v in results(spark, TEXTS, "long").items()}
    assert got[1] == TEXTS[1][1]
    assert got[2].strip() == ""
    assert got[4] == "Another opening line stands here.\nAnd another end."
    assert got[3] is None and got[5] == "" and got[6] == "One line only"
    assert got[None] == ""
    assert got[7] == "A mark ￿ inside. "


def test_passages_of_short_clauses_go(spark):
    words = "sun!! moon!! rain!! snow!! wind!! fog!! hail!! dew!! frost!! mist!! "
    verse = "Old oak,\nred kite,\nlow hill,\nlong night,\nno light,\none bell,\nfar well.\n"
    chinese = "港口今天因为维修关闭了，船只都在防波堤外面等候，没有人知道还要等多久，渔民们坐在岸边聊天，天黑以后大家才回家。"
    phrase = "yes, no, maybe, "
    texts = [(1, f"{words}The end of one."), (2, f"Before it.\n{verse}{phrase}"), (3, chinese), (4, f"Here is more. {words}{phrase}{verse}{chinese}Nothing else."), (5, f"Last, {verse.strip()}")]
    got = {k[0]: v for k, v in results(spark, texts, "long").items()}
    assert [got[i] for i in (1, 2, 3)] == [t for _, t in texts[:3]]
    assert got[4] == f"Here is more. {phrase}Nothing else."
    assert got[5] == "Last, "


def test_removes_what_repeats_in_three_lines_and_forty_characters(spark):
    draw = random.Random(4)
    clauses = ["".join(draw.choice("abcdefgh") for _ in range(draw.choice([1, 3, 8, 15, 30]))) + ", " for _ in range(60)]
    texts = [[draw.choice(clauses) for _ in range(draw.randrange(30))] for _ in range(20)]
    for _ in range(20):
        copied, start = draw.choice(texts), draw.randrange(20)
        texts.append([draw.choice(clauses) for _ in range(4)] + copied[start : start + draw.randrange(3, 12)] + [draw.choice(clauses)])
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for a in range(len(text)):
            for b in range(a + 3, len(text) + 1):
                run = tuple(text[a:b])
                if len("".join(run)) >= 40:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    df = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(df).collect()} == want
    assert want != {i: "".join(t) for i, t in enumerate(texts)}


def test_negative_ids_keep_order(spark):
    got = {k[0]: v for k, v in results(spark, [(-5, PASSAGE), (2**62, PASSAGE), (0, PASSAGE)], "long").items()}
    assert got == {-5: PASSAGE, 0: "", 2**62: ""}


def test_text_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([("a", PASSAGE), ("a", PASSAGE), ("b", PASSAGE)], "doc_id string, text string")
    kept = sorted((r["doc_id"], bool(r["text"])) for r in remove_repeated_lines(df).collect())
    assert kept in ([("a", True), ("a", True), ("b", False)], [("a", False), ("a", False), ("b", True)])


def test_lines_restore_the_text(spark):
    text = "a, b; c.\n\n  d! ￿ e? f"
    df = spark.createDataFrame([(text,), (text.replace("￿", "g"),), ("",)], "text string")
    assert [("".join(r[0])) for r in df.select(lines(df.text)).collect()] == [text, text.replace("￿", "g"), ""]


def test_lines_are_counted(spark):
    # Two rows share an id, and two are the same row.
    rows = TEXTS + [(1, "Two, clauses"), (6, "One line only")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_lines(df).groupBy("doc_id").agg(F.sum("n_lines")).collect()
    want = {i: sum(r[0] for r in df.filter(df.doc_id.eqNullSafe(i)).select(F.size(lines(df.text))).collect()) for i, _ in rows}
    assert {r[0]: r[1] for r in got} == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_lines(df).columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert remove_repeated_lines(df).count() == 0
