"""Main text of web pages, after removing each site's template.

Every element's subtree is hashed, and Spark counts on how many pages of its host each hash occurs.
Subtrees that recur across many pages of a host are template and are deleted, then
elements that are boilerplate by their tag, role or class.  Inside article elements, a subtree counts once for
all copies of an article, so a notice that stands in many articles is template and a copied article is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table

#: A subtree is template if it occurs on at least so many pages (or in so many different articles) of a host, and on this
#: share of them.
MIN_PAGES = 5
MIN_SHARE = 0.2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q ruby rt s samp small span strike "
    "strong sub sup time tt u var wbr br del".split()
)
DROPPED_TAGS = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu audio video".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer masthead cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "share sharing social related recommended comment comments disqus respond replies".split()
)
#: Reader comments may hold articles of their own; elements with the other names are kept if they hold the page's only article.
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
#: Names such as ``has-sidebar`` or ``comments-open`` tell the state of a page, not what an element is.
STATE_BEGINNINGS = frozenset("has no not with without is hide show".split())
STATE_ENDINGS = frozenset("open closed enabled disabled on off active visible hidden".split())
#: Open elements that a new one of the key closes, up to the nearest of the stopping elements.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
STOPS = frozenset("ul ol dl table article main section div body td th".split())
_NAME = re.compile(r"[a-z]+")


def boilerplate_names(names: str) -> set[str]:
    """The words among class and id names that mark an element as boilerplate."""
    found = set()
    for name in names.split():
        words = _NAME.findall(name)
        if len(words) < 2 or (words[0] not in STATE_BEGINNINGS and words[-1] not in STATE_ENDINGS):
            found |= DROPPED_NAMES.intersection(words)
    return found


class PageText(HTMLParser):
    """Text blocks of a page; ``template`` holds the subtree hashes to delete.

    ``spared`` holds the numbers of start tags whose names do not count.  ``seen`` collects the hashes of subtrees with text outside articles, ``inside`` those in articles, in order.
    """

    def __init__(self, template: Iterable[int] = (), spared: Iterable[int] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.template = frozenset(template)
        self.spared = frozenset(spared)
        self.tags = 0
        self.wrapped: tuple[int, ...] = ()  # the start tags for whose names the first article was lost
        self.has_article = False
        self.seen: set[int] = set()
        self.inside: dict[int, None] = {}
        self.articles: list[str] = []  # the articles' blocks, template included
        self.blocks: list[tuple[str, bool]] = []  # text, and whether an article holds it
        self.words: list[str] = []
        # Tag, first block, whether dropped (True, or the start tags whose names alone say so), whether in an article, content.
        self.open: list[tuple[str, int, bool | tuple[int, ...], bool, list[str]]] = [("", 0, False, False, [])]

    def flush(self) -> None:
        """End the current block."""
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((text, self.open[-1][3]))
            if self.open[-1][3]:
                self.articles.append(text)
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.close_open({"p"} | CLOSES.get(tag, set()))
            self.flush()
        if tag in VOID:
            self.words.append(" ")
            return
        _, _, dropped, article, _ = self.open[-1]
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id")).lower()
        self.tags += 1
        main = tag in ("article", "main") or given.get("role") == "main"
        marks = boilerplate_names(names) if tag not in ("html", "body") and self.tags not in self.spared else set()
        if (
            dropped is True
            or tag in DROPPED_TAGS
            or (tag == "header" and not article)
            or (given.get("role") or "").lower() in DROPPED_ROLES
            or "hidden" in given
            or not marks.isdisjoint(COMMENT_NAMES)
        ):
            dropped = True
        elif marks:
            dropped = (*(dropped or ()), self.tags)
        if main and dropped and dropped is not True:
            self.wrapped = self.wrapped or dropped
        article = not dropped and (article or main)
        self.has_article |= article
        if dropped and tag in INLINE:
            self.words.append(" ")
        self.open.append((tag, len(self.blocks), dropped, article, [tag, names]))

    def close_open(self, tags: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless an element that holds blocks stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.close_to(i)
                return
            if self.open[i][0] in STOPS:
                return

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1][0] not in INLINE:
                self.flush()
            tag, start, _, article, content = self.open.pop()
            subtree = xxhash.xxh64_intdigest("\0".join(content), seed=int(article)) - 2**63
            if article:
                self.open[-1][4].append(str(subtree) if self.open[-1][3] else "article")
                if len(content) > 2 and tag not in INLINE:
                    self.inside[subtree] = None
                    if subtree in self.template:
                        del self.blocks[start:]
                continue
            if self.open[-1][3]:
                continue  # dropped from an article
            self.open[-1][4].append(str(subtree))
            if len(content) > 2 and "article" not in content:
                if tag not in DROPPED_TAGS and (tag not in INLINE or len(self.blocks) > start):
                    self.seen.add(subtree)
                if subtree in self.template:
                    del self.blocks[start:]
            elif "article" in content:
                self.open[-1][4].append("article")

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.close_to(i)
                return
        if tag not in INLINE:
            self.flush()

    def handle_data(self, data: str) -> None:
        _, _, dropped, _, content = self.open[-1]
        if not dropped:
            self.words.append(data)
        if not data.isspace():
            content.append(" ".join(data.split()))

    def read(self, html: str) -> PageText:
        self.feed(html)
        self.close()
        self.close_to(1)
        self.flush()
        if self.wrapped and not self.has_article:
            return PageText(self.template, self.wrapped).read(html)
        return self

    def text(self) -> str:
        """The articles' blocks if the page has any, else all that is left.

        An article that other pages repeat in full, such as a pinned one, is still the text of its own page.
        """
        articles = [text for text, article in self.blocks if article]
        return "\n\n".join(articles or self.articles or [text for text, _ in self.blocks])


def host(url: str = "url") -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(host, template)``: per host, the hashes of subtrees that recur on many of its pages or in many of its articles.

    Each recurs on a given share of pages, so a host's list is bounded by its pages' mean number of
    elements over that share.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, html in zip(batch["host"], batch["html"]):
                page = PageText().read(html)
                rows.append((name, False, [None, *sorted(page.seen)]))
                if page.inside:
                    rows.append((name, True, [None, *page.inside]))
            yield pd.DataFrame(rows, columns=["host", "inside", "subtrees"])

    found = pages.select(host().alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    found = found.mapInPandas(subtrees, "host string, inside boolean, subtrees array<long>")
    # Copies of an article have the same subtrees and become one row.
    alike = found.groupBy("host", "inside", "subtrees").count()
    times = F.when(F.col("inside"), 1).otherwise(F.col("count")).alias("times")
    counts = alike.select("host", "inside", times, F.explode("subtrees").alias("subtree"))
    counts = counts.groupBy("host", "inside", "subtree").agg(F.sum("times").alias("count"))
    # The rows without a subtree count the host's pages and its different articles.
    whole = F.col("subtree").isNull()
    per_host = counts.groupBy("host").agg(
        F.max(F.when(whole & ~F.col("inside"), F.col("count"))).alias("pages"),
        F.max(F.when(whole & F.col("inside"), F.col("count"))).alias("articles"),
        F.collect_list(F.when(F.col("count") >= min_pages, F.struct("inside", "subtree", "count"))).alias("often"),
    )

    def recurs(s: Column) -> Column:
        return s.subtree.isNotNull() & (s["count"] >= min_share * F.when(s.inside, F.col("articles")).otherwise(F.col("pages")))

    return per_host.select("host", F.transform(F.filter("often", recurs), lambda s: s.subtree).alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    White space inside a block is one space and blocks are joined by an empty line.  A null html has an
    empty text; pages without a host share one template.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([PageText(t if t is not None else ()).read(h).text() for h, t in zip(html, template)], dtype=object)

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host().alias("host"))
    joined = rows.join(site_templates(pages), "host", "left")
    return joined.select("page_id", "url", extract("html", "template").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages"))
