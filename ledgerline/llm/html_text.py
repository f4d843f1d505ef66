"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a sequence of words, which add to the score, and tags, which take
from it.  One scan finds the contiguous region with the highest sum.  The
weights come from labelled pages: those whose own markup says which part is
the article.  Parts of the region that are plainly something else, such as a
form or an advert between two paragraphs, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from at most.
TRAINING_PAGES = 2_000

_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul caption".split()
)
INLINE = frozenset("a abbr b cite code em font i mark q s small span strong sub sup u".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("head nav footer aside form menu dialog button select object canvas audio video".split())
#: Words in class, id and role names of parts that do not belong to the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended recommendations share sharing social footer comment comments commentlist disqus reply replies respond pagination pager toolbar search complementary contentinfo".split()
)
#: Words that say nothing about a part; an id is often made from a heading's words, so it counts only without others.
PLAIN_NAMES = frozenset("area bar block bottom box column container content footer form group header inner item left links list main outer page panel right section site top wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Classes of article elements that are a reader's comment.
COMMENTS = frozenset(["comment", "reply"])
#: These may hold the article's title, so they count as aside outside the article only.
HEADERS = frozenset(["header", "masthead", "topbar"])
ARTICLE = frozenset(["article", "main"])


def _words(names: str) -> set[str]:
    return {word.lower() for word in _PART.findall(names)}


def _is_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether the attributes of an element say that it is hidden or no part of an article."""
    values = {found[1].lower(): found[2] or found[3] or found[4] or "" for found in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or _NO_DISPLAY.search(values.get("style", "")):
        return True
    if name in ARTICLE:
        return not COMMENTS.isdisjoint(values.get("class", "").lower().split())
    if name in HEADINGS:
        return False
    unwanted = ASIDE_NAMES if inside else ASIDE_NAMES | HEADERS
    own = _words(values.get("id", ""))
    return bool(_words(f"{values.get('class', '')} {values.get('role', '')}") & unwanted) or bool(own & unwanted and own <= unwanted | PLAIN_NAMES)


def pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Tags and texts in page order: tag name or ``""``, text, whether inside an article, whether aside from it."""
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, inside an article, aside
    for found in _PIECE.finditer(page):
        inside, aside = stack[-1][1:] if stack else (False, False)
        name = (found[3] or "").lower()
        if not name:
            text = found[0]
            if text[0] != "<" or text == "<":
                yield "", text, inside, aside
            continue
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        else:
            if name in BLOCKS or name == "body":
                while stack and (stack[-1][0] in ("p", "head") or stack[-1][0] == name == "li" or (stack[-1][0] in INLINE and any(s[0] == "p" for s in stack[-4:]))):
                    stack.pop()
                inside, aside = stack[-1][1:] if stack else (False, False)
            if name not in VOID and not found[4].rstrip().endswith("/"):
                inside = inside or name in ARTICLE
                aside = aside or name in ASIDE or (name == "header" and not inside)
                if not aside and found[4] and name not in ("html", "body"):
                    aside = _is_aside(name, found[4], inside)
                stack.append((name, inside, aside))
        yield name, "", inside, aside


class Weights:
    """Scores of tags (never positive) and of words inside, outside and without an article element."""

    def __init__(self, tags: dict[str, float] | None = None, outside: float = -1.0):
        self.tags, self.outside = tags or {}, outside

    def tag(self, name: str) -> float:
        return self.tags.get(name, -0.05 if name in BLOCKS or name in INLINE or name == "br" else -0.5)


def learn_weights(pages: DataFrame, page_html: str = "html", rows: int = TRAINING_PAGES) -> Weights:
    """Weights from ``rows`` different pages that mark their article, chosen by hash, and their copies.

    Only hashes are ordered; the pages are read where they lie.

    A tag weighs the more against a region the more often it stands outside
    articles.  Without such pages the weights are fixed ones.
    """
    labelled = pages.filter(F.lower(page_html).contains("<article")).select(F.col(page_html).alias("page"))
    highest = labelled.select(F.xxhash64("page").alias("hash")).distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    labelled = labelled.filter(F.xxhash64("page") <= F.lit(highest).cast("long"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inner, outer = Counter(), Counter()
            for page in frame["page"]:
                for name, text, inside, aside in pieces(page):
                    (inner if inside and not aside else outer)[name] += 1 if name else len(text.split())
            names = sorted({*inner, *outer})
            yield pd.DataFrame({"name": pd.Series(names, dtype=object), "inner": [inner[n] for n in names], "outer": [outer[n] for n in names]})

    counts = labelled.mapInPandas(count, "name string, inner long, outer long").groupBy("name").agg(F.sum("inner").alias("inner"), F.sum("outer").alias("outer"))
    common = counts.orderBy(F.desc(F.col("inner") + F.col("outer")), "name").limit(200).collect()
    odds = {r["name"]: math.log((r["outer"] + 1) / (r["inner"] + 1)) for r in common}
    tags = {n: -min(3.0, max(0.05, o)) for n, o in odds.items() if n and n not in ARTICLE}
    return Weights(tags, -max(0.2, min(3.0, -odds.get("", -1.0))))


def main_text(page: str | None, weights: Weights) -> str:
    """The article of ``page``: blocks joined by an empty line, white space collapsed."""
    if not page:
        return ""
    items = list(pieces(page))
    marked = any(inside and not aside and text.strip() for _, text, inside, aside in items)
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (name, text, inside, aside) in enumerate(items):
        if total <= 0:
            total, start = 0.0, i
        if name:
            total += 0.0 if inside else weights.tag(name)
        elif not aside:
            total += len(text.split()) * (1.0 if inside or not marked else weights.outside)
        if total > best:
            best, region = total, (start, i + 1)
    blocks, current = [], []
    for name, text, _, aside in items[region[0] : region[1]]:
        if name in BLOCKS:
            blocks.append("".join(current))
            current = []
        elif name in ("br", "td", "th"):
            current.append(" ")
        elif not name and not aside:
            current.append(text)
    blocks.append("".join(current))
    return "\n\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def extract_text(page: Column, weights: Weights) -> Column:
    """Main text of a column of pages; empty for NULL and for pages without any."""

    @F.pandas_udf("string")
    def run(batch: pd.Series) -> pd.Series:
        return batch.map(lambda p: main_text(p, weights), na_action=None).astype(object)

    return run(page)
