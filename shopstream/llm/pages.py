"""Main text of web pages, freed from what a site repeats around it.

A page is read as a tree.  Every container in it (a menu, a box, a list) gets a hash of its tag and
all that it holds.  Spark counts, host by host, on how many different pages a container recurs; one
that recurs on many belongs to the site's template and goes, whatever its tag or class.  Pages with
the same longest passage are copies of one article and count once, so copied articles don't look
like templates, and a container that holds this passage always stays.

Hosts with few pages give little to count.  What remains is therefore also held against the markup:
elements made for menus, notices, forms or comments go, and if a page marks its article, text
outside goes too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shopstream.storage import kept

#: Different pages of a host on which a container must recur to count as template.
MIN_PAGES = 5

#: Elements whose text is no text of the page, and those made for other things than its article.
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video"}
ASIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "textarea"}
ARTICLE = {"article", "main"}
CONTAINERS = UNSEEN | ASIDE | ARTICLE | {"header", "body", "div", "section", "ul", "ol", "dl", "table", "figure", "details", "fieldset"}
#: Elements that begin and end a block of text without being containers.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "summary", "blockquote",
          "pre", "address", "hgroup", "br", "hr", "option", "legend", "center"}
#: Roles, classes and ids of things beside the article; longer names may follow after - or _.
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu", "menubar"}
ASIDE_NAMES = re.compile(
    r"(ads?|advert|adverts|advertisement|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|cookies?|consent"
    r"|gdpr|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|disqus|replies)([-_].*)?"
)


def _beside(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ASIDE or (attributes.get("role") or "").lower() in ASIDE_ROLES:
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    return tag != "body" and any(ASIDE_NAMES.fullmatch(name) for name in names)


class _Container:
    __slots__ = ("tag", "digest", "blocks", "unseen", "beside", "article", "parts")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: _Container | None):
        self.tag, self.digest, self.blocks = tag, blake2b(tag.encode(), digest_size=8), []
        self.unseen = tag in UNSEEN or parent is not None and parent.unseen
        marked = tag in ARTICLE or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
        inherited = parent is not None and parent.beside and not (marked and parent.tag == "form")
        self.article = marked or parent is not None and parent.article
        self.beside = inherited or _beside(tag, attributes) or tag == "header" and not self.article
        self.parts: tuple[int, ...] = ()


class Page(HTMLParser):
    """The blocks of a page in order, each with its text and the containers around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[_Container]]] = []
        self.hashes: dict[_Container, int] = {}
        self._open = [_Container("html", {}, None)]
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        while self._open:
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTAINERS:
            self._end_block()
            if tag == "body" and self._open[-1].tag == "head":
                self._leave()
            self._open.append(_Container(tag, dict(attrs), self._open[-1]))
        elif tag in BLOCKS:
            self._end_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINERS:
            self._end_block()
            if any(c.tag == tag for c in self._open[1:]):
                while self._leave() != tag:
                    pass
        elif tag in BLOCKS:
            self._end_block()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which nobody reads

    def _end_block(self) -> None:
        if not self._text:
            return
        found = " ".join("".join(self._text).split())
        self._text.clear()
        if found:
            self.blocks.append((found, self._open.copy()))
            self._open[-1].digest.update(b"\0" + found.encode("utf-8", "surrogatepass"))

    def _leave(self) -> str:
        closed = self._open.pop()
        value = closed.digest.digest()
        self.hashes[closed] = int.from_bytes(value, "little", signed=True)
        if self._open:
            self._open[-1].digest.update(b"\1" + value)
        return closed.tag

    def article(self) -> list[tuple[str, list[_Container]]]:
        """Blocks that the markup doesn't set aside."""
        seen = [b for b in self.blocks if not b[1][-1].beside]
        return [b for b in seen if b[1][-1].article] or seen


def site_parts(html: str) -> tuple[int, list[int]]:
    """A hash of the page's longest passage, and those of all containers that don't hold it."""
    page = Page(html)
    text, around = max(page.article() or page.blocks, key=lambda b: len(b[0]), default=("", []))
    holders = {c for _, containers in page.blocks for c in containers} - set(around)
    passage = int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)
    return passage, sorted({page.hashes[c] for c in holders})


def article_text(html: str, template: set[int]) -> str:
    """The page's text without containers whose hashes are in ``template``."""
    page = Page(html)
    return " ".join(text for text, around in page.article() if not any(page.hashes[c] in template for c in around))


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


@F.pandas_udf(StructType([StructField("passage", LongType()), StructField("parts", ArrayType(LongType()))]))
def _site_parts(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([site_parts(h) for h in html], columns=["passage", "parts"])


@F.pandas_udf(StringType())
def _article_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for html, templates in batches:
        yield pd.Series([article_text(h, set() if t is None else set(t)) for h, t in zip(html, templates)], dtype=object)


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_pages: int = MIN_PAGES) -> DataFrame:
    """``id_column, url_column, text`` for every row of ``pages``: the article of each page, its
    blocks joined by single spaces.

    A null or empty page has an empty text.  Without a host in its address, a page is judged by
    its markup alone.  Ids may be null or repeat; other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("address"), F.coalesce(html_column, F.lit("")).alias("html"),
        _host(url_column).alias("host"),
    ).withColumn("page", F.unhex(F.md5(F.col("html").cast("binary"))))
    read = rows.where("host != '' and html != ''").select("host", "page", _site_parts("html").alias("found"))
    parts = kept(read.select("host", "page", "found.passage", F.explode("found.parts").alias("part")), "site_parts")
    recurring = parts.select("host", "part", "passage").distinct().groupBy("host", "part").count().where(F.col("count") >= min_pages)
    templates = parts.join(recurring, ["host", "part"], "left_semi").groupBy("host", "page").agg(F.collect_set("part").alias("template"))
    return rows.join(kept(templates, "site_templates"), ["host", "page"], "left").select(
        F.col("id").alias(id_column), F.col("address").alias(url_column), _article_text("html", "template").alias("text")
    )
