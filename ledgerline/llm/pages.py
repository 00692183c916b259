"""Main text of web pages, with host-wide boilerplate found through suffix arrays.

A page's own markup tells most of what isn't content: menus, forms, adverts and the like, or an
<article> that holds the text. What is left is compared within the host. The pages' token streams are
put one after the other and all their suffixes sorted, so that text that repeats on other pages stands
next to its copies. Boilerplate is what a good share of a host's pages repeat; the unique runs stay.

Since it is defined by that share, any random part of a large host's pages shows it. Such a host is
dealt into parts of bounded size by a hash of the page, so none sits in one task.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.shared import word_hashes
from ledgerline.llm.urls import url_host

# Elements whose content is never main text.
DROPPED = {
    *("head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas"),
    *("nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "audio", "video"),
}
# Names in a class, id or role that say the same of any element.
DROPPED_NAMES = {
    *("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "cookie", "consent", "notice"),
    *("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "complementary"),
    *("comments", "comment", "replies", "respond", "newsletter", "subscribe", "share", "social", "popup", "modal"),
    *("related", "search", "contentinfo", "dialog", "alert", "commentlist", "masthead"),
}
# Words that may stand beside these in a compound name, as in site-footer. Any other word makes the
# name say something else: has-sidebar and no-comments describe the element that holds the text.
BESIDE_NAMES = {
    *("site", "global", "top", "bottom", "area", "bar", "box", "list", "links", "buttons", "widget", "container"),
    *("wrapper", "section", "block", "form", "posts", "signup", "main", "page", "reader", "user", "body", "slot"),
    *("google", "text", "item", "thread"),
}
# A header with one of these names is the site's; any other may hold the article's title.
SITE_HEADERS = {"site-header", "page-header", "main-header", "top-header", "global-header"}
# Elements that hold a piece of text. Their names often speak of the text, as in "notice period".
TEXT_ELEMENTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "td", "th", "figcaption"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img"),
    *("ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time"),
    *("tt", "u", "var", "wbr", "math", "mi", "mn", "mo", "mrow", "msup", "msub", "mfrac", "msqrt", "mtext"),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# A start of one of these ends an open one of the same kind, as browsers do.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
NAME = re.compile("[a-z]+")
# A host's pages are compared in parts of about this many bytes of html.
PART_BYTES = 8 << 20
# So many large hosts can be sent to all tasks: some 100 MB at the most.
MAX_BROADCAST_HOSTS = 1_000_000


def _names_dropped(value: str) -> bool:
    """Whether one of the names in a class, id or role says that the element isn't main text."""
    for name in value.lower().split():
        words = set(NAME.findall(name))
        if name in SITE_HEADERS:
            return True
        if not words.isdisjoint(DROPPED_NAMES) and words <= DROPPED_NAMES | BESIDE_NAMES:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects (in main region, text) for each block that isn't dropped, and dropped text apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, dropped, main
        self.blocks: list[tuple[bool, bool, str]] = []  # dropped, main, text
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            _, dropped, main = self.open[-1] if self.open else ("", False, False)
            self.blocks.append((dropped, main, text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT and self.open and self.open[-1][0] == tag:
            self.open.pop()
        _, dropped, main = self.open[-1] if self.open else ("", False, False)
        by_name = ("role",) if tag in TEXT_ELEMENTS else ("class", "id", "role")
        named = any(k == "hidden" or (k in by_name and v and _names_dropped(v)) for k, v in attrs)
        drops = dropped or tag in DROPPED or (tag == "header" and not main) or (named and tag not in ("html", "body"))
        if drops and not dropped:
            self.end_block()
        if tag not in INLINE or drops != dropped:
            self.open.append((tag, drops, main or (tag in ("article", "main") and not drops)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or (self.open and self.open[-1][0] == tag):
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def _blocks(html: str | None) -> list[tuple[bool, bool, str]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _marked_text(html: str | None) -> tuple[bool, str]:
    """Whether the page declares a main region, and the text that its markup leaves, a line per block."""
    blocks = _blocks(html)
    declared = any(main for _, main, _ in blocks)
    return declared, "\n".join(t for dropped, main, t in blocks if not dropped and (main or not declared))


def pages_sharing(tokens: np.ndarray, page: np.ndarray, run: int) -> np.ndarray:
    """For each token, on how many distinct pages the `run` tokens from there on stand; 0 if fewer are left.

    Sorts all suffixes of the pages' joined tokens by prefix doubling: each step orders them by twice
    as many tokens, from the ranks of the step before. Only the first `run` tokens matter here.
    """
    n = len(tokens)
    shared = np.zeros(n, np.int64)
    starts = np.arange(max(0, n - run + 1))
    starts = starts[page[starts] == page[starts + run - 1]]
    if not len(starts):
        return shared
    rank, depth = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while depth < run:
        step = min(depth, run - depth)
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        depth += step
    array = starts[np.argsort(rank[starts], kind="stable")]  # equal suffixes stay in page order
    new_text = np.diff(rank[array], prepend=-1) != 0
    new_page = new_text | (np.diff(page[array], prepend=-1) != 0)
    group = np.cumsum(new_text) - 1
    shared[array] = np.bincount(group, new_page).astype(np.int64)[group]
    return shared


def _unique_runs(lines: list[list[str]], covered: np.ndarray, declared: bool) -> list[str]:
    """The page's blocks without repeated text; a declared main region only loses whole blocks."""
    if declared and 2 * covered.sum() > len(covered):
        return [" ".join(words) for words in lines]  # mostly shared: an edited copy of an article
    kept, at = [], 0
    for words in lines:
        own = covered[at : at + len(words)]
        at += len(words)
        if declared:
            left = [] if own.all() else words
        else:
            left = [w for w, c in zip(words, own, strict=True) if not c]
        if left:
            kept.append(" ".join(left))
    return kept


def without_repeats(texts: list[tuple[bool, str]], run: int, share: float, main_share: float) -> list[str]:
    """Main texts of pages of one host, from (declares a main region, text with a line per block).

    A stretch of `run` tokens or more is boilerplate if it stands in two distinct texts or more and in
    at least `share` of them. In a declared main region these are four and `main_share`.
    """
    distinct = list(dict.fromkeys(texts))
    lines = [[line.split(" ") for line in text.split("\n")] if text else [] for _, text in distinct]
    sizes = [sum(map(len, page)) for page in lines]
    page = np.repeat(np.arange(len(distinct)), sizes)
    tokens = word_hashes([w.encode("utf-8", "replace") for own in lines for words in own for w in words])
    shared = pages_sharing(tokens, page, run) if len(distinct) > 1 else np.zeros(len(tokens), np.int64)
    found, at = {}, 0
    for text, own, size in zip(distinct, lines, sizes, strict=True):
        declared = text[0]
        least = max(4, main_share * len(distinct)) if declared else max(2, share * len(distinct))
        starts = np.flatnonzero(shared[at : at + size] >= least)
        at += size
        if len(starts):
            edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + run, minlength=size + 1)
            found[text] = "\n\n".join(_unique_runs(own, np.cumsum(edges)[:size] > 0, declared))
        else:
            found[text] = text[1].replace("\n", "\n\n")
    return [found[t] for t in texts]


def main_text(
    pages: DataFrame,
    key: str = "page_id",
    run: int = 8,
    share: float = 0.25,
    main_share: float = 0.9,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row per page: key, url, text and n_chars.

    Blocks keep the page's order and are joined by two line ends; white space within one becomes a
    space. Markup decides first: a page with an <article> or <main> gives what is in it, any other
    page all its text, both without menus, adverts and the like. An <article> inside an excluded
    element, such as a reader's comment, doesn't count.

    Then stretches of `run` tokens or more go that at least `share` of the host's distinct texts
    repeat. In an <article> or <main> only whole blocks go that nearly every text has (`main_share`,
    and four at least), as a site's template does; lines that many articles quote are content. An
    article that is mostly shared stays whole, since it is an edited copy. Equal texts count as one,
    so exact copies stay whole too. Pages without a host are compared with each other. Null pages
    give an empty text. Repeated rows give repeated results. Other columns are ignored.

    A host with more than `part_bytes` of html is compared in parts, each a random share of its pages.
    """
    source = pages.select(F.col(key).alias("_key"), "url", "html", url_host(F.col("url")).alias("_host"))
    size = F.sum(F.octet_length("html"))
    large = source.groupBy("_host").agg(F.ceil(size / part_bytes).alias("_parts")).where("_parts > 1").checkpoint()
    if large.count() <= MAX_BROADCAST_HOSTS:
        large = F.broadcast(large)

    @F.pandas_udf("struct<declared:boolean,text:string>")
    def marked(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_marked_text(h) for h in htmls], columns=["declared", "text"])

    def compare(part: pa.Table) -> pa.Table:
        texts = list(zip(part["_declared"].to_pylist(), part["_text"].to_pylist(), strict=True))
        found = pa.array(without_repeats(texts, run, share, main_share), pa.string())
        return pa.table({key: part["_key"], "url": part["url"], "text": found})

    dealt = source.join(large, "_host", "left").select(
        "_key",
        "url",
        "_host",
        F.pmod(F.xxhash64("url", "html"), F.coalesce("_parts", F.lit(1))).alias("_part"),
        marked.asNondeterministic()("html").alias("_marked"),
    )
    texts = dealt.select(
        "_key", "url", "_host", "_part", F.col("_marked.declared").alias("_declared"), F.col("_marked.text").alias("_text")
    )
    schema = T.StructType([T.StructField(key, source.schema["_key"].dataType)]).add("url", "string").add("text", "string")
    return texts.groupBy("_host", "_part").applyInArrow(compare, schema).withColumn("n_chars", F.length("text"))
