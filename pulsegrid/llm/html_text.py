"""Main text of web pages: page structure, and repeated text per host.

A page is cut into blocks. Text inside the page's article is content. All other
text goes, page after page, into the token stream of its host. A suffix array of
the stream brings equal runs of tokens together; runs that several pages of the
host share are boilerplate, and a block that they cover is removed. What is left
is unique to its page and stays, unless its markup says what it is: a menu, a
footer, an advert, a form or a comment never belongs to the main text, however
rare it is.

A host's pages are dealt into random groups of about ``group`` pages with a stream
each, so a host with a third of all pages is no task of its own. Menus and notices
repeat in every group. The groups follow from the pages alone, not from how the table is
partitioned.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by line breaks. A null or empty page has the empty text.
Broken markup never fails: an unclosed tag is closed with its parent, and a
page that ends early ends there. Time grows with a page's length, however many tags stay
open. Pages without a URL share the host "". Repeated rows each get their text, and
count once as boilerplate. An empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm.tables import filled, stored

MARKUP = re.compile(r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|<(/?)([a-zA-Z][\w:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL)
HINTS = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
# Elements whose content is never shown as text, or not as running text.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "xmp"}
HIDDEN = {"nav", "aside", "form", "footer", "button", "select", "svg", "head", "menu", "dialog", "object", "canvas",
          "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BREAKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "tfoot", "thead", "tr", "ul"}
SPACES = {"br", "td", "th", "option"}
# Words in class, id and role that name what is not the article.
SIDE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
        "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus",
        "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
        "pager", "pagination", "popup", "promo", "recommended", "related", "replies", "reply", "search", "share",
        "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PAGE_HEAD = {"header", "masthead"}
SHORT_LIST = 100_000  # hosts
ARTICLE, OPEN, SIDELINE = "article", "open", "side"


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's markup says that it isn't part of the article."""
    if tag in HIDDEN or tag == "header" and not in_article:
        return True
    for name, value in HINTS.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name in ("class", "id", "role") and tag not in ("body", "html", "main"):
            words = set(re.split(r"[^a-z]+", value))
            if words & SIDE or not in_article and words & PAGE_HEAD:
                return True
    return False


def blocks_of(page: str) -> list[tuple[str, str]]:
    """(kind, text) of each block, in page order; kind is ARTICLE, OPEN or SIDELINE."""
    blocks: list[tuple[str, str]] = []
    pieces: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = [("", OPEN)]
    is_open: Counter[str] = Counter()
    breaks: list[int] = []  # places of block elements in the stack

    def end_block() -> None:
        # An advert inside a sentence is a block of its own and doesn't split the sentence.
        for kind in dict.fromkeys(k for k, _ in pieces):
            if words := html.unescape("".join(text for k, text in pieces if k == kind)).split():
                blocks.append((kind, " ".join(words)))
        pieces.clear()

    def close_from(depth: int) -> None:
        is_open.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]
        while breaks and breaks[-1] >= depth:
            breaks.pop()

    at = 0
    while found := MARKUP.search(page, at):
        pieces.append((stack[-1][1], page[at:found.start()]))
        at = found.end()
        closing, tag, attributes = (found[i] or found[i + 3] or "" for i in (1, 2, 3))
        tag = tag.lower()
        if tag in SPACES:
            pieces.append((stack[-1][1], " "))
        if tag in BREAKS:
            end_block()
        if closing:
            if is_open[tag] > 0:
                close_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif tag and tag not in VOID:
            # A new block ends an open paragraph, and a new list item the one before.
            if tag in BREAKS and breaks and (stack[breaks[-1]][0] == "p" or stack[breaks[-1]][0] == "li" == tag):
                close_from(breaks[-1])
            kind = stack[-1][1]
            if kind != SIDELINE and _is_side(tag, attributes, kind == ARTICLE):
                kind = SIDELINE
            elif kind == OPEN and tag in ("article", "main"):
                kind = ARTICLE
            if tag in BREAKS:
                breaks.append(len(stack))
            is_open[tag] += 1
            stack.append((tag, kind))
    pieces.append((stack[-1][1], page[at:]))
    end_block()
    return blocks


def repeated_runs(tokens: np.ndarray, page: np.ndarray, run: int, pages: int) -> np.ndarray:
    """Which tokens lie in a run of ``run`` tokens that ``pages`` pages or more share.

    The suffixes are ranked by their first 1, 2, 4 ... tokens until ``run`` tokens
    are compared; equal ranks are then neighbours in the suffix array.
    """
    n = len(tokens)
    rank, known = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while known < run:
        step = min(known, run - known)
        after = np.full(n, -1, np.int64)
        after[:max(n - step, 0)] = rank[step:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        known += step
    suffixes = np.lexsort((page, rank))
    first = np.ones(n, bool)
    first[1:] = rank[suffixes][1:] != rank[suffixes][:-1]
    new_page = first.copy()
    new_page[1:] |= page[suffixes][1:] != page[suffixes][:-1]
    group = np.cumsum(first) - 1
    shared = np.bincount(group, new_page)[group] >= pages
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, suffixes[shared], 1)
    np.add.at(covered, np.minimum(suffixes[shared] + run, n), -1)
    return np.cumsum(covered[:n]) > 0


def repeated_blocks(pages: list[list[str]], run: int = 3, long: int = 20, least: int = 3,
                    share: float = 0.05) -> list[list[bool]]:
    """Which blocks of each page repeated runs of tokens cover for four fifths or more.

    A run counts as repeated on ``least`` pages and a ``share`` of all pages. It has
    ``long`` tokens; ``run`` are enough for a block that is repeated as a whole, as
    phrases of a few words recur in any text. Every block ends in a mark, so that
    short entries such as a menu's form runs too.
    """
    ids: dict[str, int] = {}
    tokens, page, bounds = [], [], []
    for p, texts in enumerate(pages):
        tokens.append(-2 - p)  # no run goes on from one page to the next
        for text in texts:
            start = len(tokens)
            tokens += [ids.setdefault(word, len(ids)) for word in text.split()]
            tokens.append(-1)
            bounds.append((start, len(tokens)))
        page += [p] * (len(tokens) - len(page))
    if not bounds:
        return [[] for _ in pages]
    enough = max(least, int(np.ceil(share * len(pages))))
    holders = Counter(text for texts in pages for text in set(texts))
    short_runs, long_runs = (np.concatenate([[0], np.cumsum(repeated_runs(np.array(tokens), np.array(page), n, enough))])
                             for n in (run, long))
    places = iter(bounds)

    def is_repeated(text: str) -> bool:
        start, end = next(places)
        upto = short_runs if holders[text] >= enough else long_runs
        return bool(5 * (upto[end] - upto[start]) >= 4 * (end - start))

    return [[is_repeated(text) for text in texts] for texts in pages]


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each of some pages of one host.

    Pages with the same blocks are one page, so that an article stored under several
    addresses doesn't count as repeated.
    """
    contents = [tuple(blocks_of(page)) for page in pages]
    parsed = list(dict.fromkeys(contents))
    repeated = repeated_blocks([[text for kind, text in blocks if kind != ARTICLE] for blocks in parsed])
    texts = {}
    for blocks, seen in zip(parsed, repeated, strict=True):
        boilerplate = iter(seen)
        texts[blocks] = "\n".join([text for kind, text in blocks
                                   if kind == ARTICLE or not next(boilerplate) and kind == OPEN])
    return [texts[blocks] for blocks in contents]


def extract(pages: DataFrame, group: int = 400) -> DataFrame:
    """One row per page: page_id, url, text and n_chars."""

    def extracted(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        return some[["page_id", "url"]].assign(text=main_texts(some["html"].tolist()))

    host = F.lower(F.regexp_extract(filled("url"), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", filled("html").alias("html"), host.alias("host"))
    large = stored(hosted.groupBy("host").agg(F.ceil(F.count("*") / group).alias("groups")).where("groups > 1"), "large-hosts")
    # Pages need not move to their host's number of groups while the list of large hosts is short.
    groups = F.broadcast(large) if large.count() <= SHORT_LIST else large
    part = F.coalesce(F.pmod(F.xxhash64("page_id", "url"), "groups"), F.lit(0))
    dealt = hosted.join(groups, "host", "left").withColumn("place", F.concat_ws(" ", part, "host")).drop("host", "groups")
    kinds = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return dealt.groupBy("place").applyInPandas(extracted, kinds).withColumn("n_chars", F.length("text").cast("long"))
