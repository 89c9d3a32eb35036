"""Main text of web pages, without what a site repeats on its pages.

Markup already names many parts that are no article: scripts, menus, footers,
adverts, comments. The rest of a site's template shows by repetition: every
element's subtree is hashed, the hashes are counted per host over all its different
pages, and subtrees that recur on many of them are deleted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

#: A subtree is template from this many different pages and this share of a host's pages on,
MIN_PAGES = 5
MIN_SHARE = 0.2
#: and from this many different pages on whatever their share, as large sites have many sections.
MANY_PAGES = 50
#: A subtree with most of a page's text and at least this many characters is a story, not template.
MIN_STORY_CHARS = 200

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Dropped parts that stand between blocks, and those that may stand inside a line of text.
_DROPPED_BLOCKS = set("nav aside footer form dialog menu".split())
_DROPPED = _DROPPED_BLOCKS | set("head script style noscript template button select textarea iframe object svg canvas".split())
#: Elements that may be a site's template; paragraphs and headings only go with an element around them.
_REPEATABLE = set("div section ul ol dl table figure details header fieldset center".split())
_BLOCKS = _REPEATABLE | _DROPPED_BLOCKS | set(
    "html body main article p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre address figcaption summary hr".split()
)
_MAIN = {"article", "main"}
#: Names in class, id or role that mark an element as no part of the article.
_MARKED = set(
    "ad ads advert advertisement adverts sponsored promo banner cookie cookies consent notice sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs comment comments disqus footer newsletter subscribe popup modal share social related contentinfo "
    "complementary search dialog alert".split()
)
#: A name of several words is about its last one, unless that only says what kind of element it is:
#: "site-nav" and "nav-bar" are menus, "share-price" is a price.
_KINDS_OF_ELEMENT = set(
    "area bar block box button buttons column container content form frame group icons inner item items left link links list "
    "panel right row section slot top unit widget wrap wrapper".split()
)
#: "with-sidebar" and "no-sidebar" describe what is around a sidebar.
_ABOUT_LAYOUT = {"with", "has", "no", "without"}


def _is_marked(name: str, unwanted: set[str]) -> bool:
    words = name.replace("_", "-").split("-")
    while len(words) > 1 and (words[-1] in _KINDS_OF_ELEMENT or words[-1].isdigit()):
        words.pop()
    return words[-1] in unwanted and _ABOUT_LAYOUT.isdisjoint(words[:-1])


class _Page(HTMLParser):
    """Blocks of text with the subtree hashes around them, in time linear in the page however deep it nests."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []  # [tag, dropped, in main part, nearest element number, content for the hash]
        self.open: Counter = Counter()  # tags on the stack
        self.blocks: list[tuple[str, bool, int]] = []  # text, in main part, nearest element number
        self.hashes: dict[int, int] = {}
        self.around = [0]  # for each numbered element the one around it; 0 is the page
        self.text: list[str] = []

    def _end_block(self):
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, bool(self.stack) and self.stack[-1][2], self.stack[-1][3] if self.stack else 0))

    def _close(self) -> str:
        import xxhash

        tag, _, _, number, content = self.stack.pop()
        self.open[tag] -= 1
        above = self.stack[-1] if self.stack else None
        own = number != (above[3] if above else 0)
        if content or own:
            subtree = xxhash.xxh64_intdigest("\x00".join([tag, *content]))
            if own:
                self.hashes[number] = subtree
            if content and above:
                above[4].append(f"<{subtree}>")
        return tag

    def _close_until(self, tags: set[str]) -> None:
        while self._close() not in tags:
            pass

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._end_block()
            if self.open["p"]:  # a block ends an open paragraph
                self._close_until({"p"})
            if tag in _MAIN and self.open["nav"]:  # a menu holds no article, so its end was forgotten
                self._close_until({"nav"})
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        above = self.stack[-1] if self.stack else [None, False, False, 0, []]
        dropped = above[1] or tag in _DROPPED or (tag == "header" and not above[2])
        if not dropped and tag not in ("html", "body", "main"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
            unwanted = _MARKED if tag != "article" else {"comment", "comments"}
            dropped = any(_is_marked(name, unwanted) for name in names)
        number = above[3]
        if tag in _REPEATABLE and not dropped:
            self.around.append(number)
            number = len(self.around) - 1
        self.stack.append([tag, dropped, above[2] or tag in _MAIN, number, []])
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if self.open[tag]:
            if tag in _BLOCKS:
                self._end_block()
            self._close_until({tag})

    def handle_data(self, data):
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)
            if self.stack:
                self.stack[-1][4].append(data)

    def finish(self):
        self.close()
        self._end_block()
        while self.stack:
            self._close()
        return self


def _parsed(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    return page.finish()


def main_text(html: str | None, template: set[int]) -> str:
    """The blocks of the article, joined by empty lines, without subtrees whose hash is in ``template``.

    A long subtree with more than half of the page's text stays: a story that many pages of
    a site carry, each with its own date line, is still what these pages are about.
    """
    page = _parsed(html)
    in_main = any(main for _, main, _ in page.blocks)
    blocks = [(text, number) for text, main, number in page.blocks if main or not in_main]
    if template:
        held = [0] * len(page.around)
        for text, number in blocks:
            held[number] += len(text)
        for number in range(len(held) - 1, 0, -1):  # inner elements have higher numbers
            held[page.around[number]] += held[number]
        gone = [False] * len(held)
        for number in range(1, len(held)):
            is_story = held[number] >= MIN_STORY_CHARS and 2 * held[number] > held[0]
            repeated = page.hashes[number] in template and not is_story
            gone[number] = repeated or gone[page.around[number]]
        blocks = [(text, number) for text, number in blocks if not gone[number]]
    return "\n\n".join(text for text, _ in blocks)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


@F.pandas_udf(T.ArrayType(T.LongType()))
def _subtrees(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: sorted({_signed(h) for h in _parsed(html).hashes.values()}))


@F.pandas_udf(T.StringType())
def _main_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, templates in batches:
        yield pd.Series(
            [main_text(html, set() if t is None else {h % (1 << 64) for h in t.tolist()}) for html, t in zip(pages, templates)],
            dtype=object,
        )


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, page, template) for pages with subtrees that recur on many of their host's different pages.

    ``page`` is the hash of the html and ``template`` the hashes of those subtrees that
    the page holds, so a site's whole list goes nowhere. Copies of a page count once.
    """
    seen = pages.select(host_of(F.col(url_col)).alias("host"), F.xxhash64(html_col).alias("page"), _subtrees(html_col).alias("hashes"))
    seen = stage(seen.where(F.size("hashes") > 0), "page-subtrees").distinct()
    n_pages = seen.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    held = seen.select("host", "page", F.explode("hashes").alias("hash"))
    counts = held.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES)
    recurs = (F.col("n") >= MANY_PAGES) | (F.col("n") >= MIN_SHARE * F.col("n_pages"))
    common = stage(counts.join(n_pages, "host").where(recurs).select("host", "hash"), "site-subtrees")
    return held.join(common, ["host", "hash"]).groupBy("host", "page").agg(F.collect_list("hash").alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url, main ``text`` (empty if there is none) and ``n_chars``.

    White space in a block becomes one space; blocks stand in page order with an
    empty line between them. Null and empty html give empty text, a null url a host
    of its own; repeated rows return repeated rows. Other columns are not read.
    """
    templates = stage(site_templates(pages, url_col, html_col), "site-templates")
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))
    rows = rows.withColumn("host", host_of(F.col("_url"))).withColumn("page", F.xxhash64("_html"))
    rows = rows.join(templates, ["host", "page"], "left")
    texts = rows.select("_id", "_url", _main_texts("_html", "template").alias("text"))
    return texts.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
