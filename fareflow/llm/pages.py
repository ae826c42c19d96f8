"""Main text of web pages, without the templates of their sites.

Two views of a page decide what goes. Its own markup names menus, footers,
forms, adverts and the like. Across a site, a container whose whole subtree
recurs on many pages with different articles is template, whatever it is
called: subtrees are hashed, counted per host in Spark and deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareflow.llm import text as tx
from fareflow.workspace import StepTables, fresh_area, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words in a class, id or role that mark an element as something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies disqus gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion related recommended search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Those of them that articles also use for parts of their own, such as a section on related work. Inside an
#: article they count only where most of the text is links.
WEAK_WORDS = frozenset("alert banner menu notice notices recommended related search toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments discussion replies reply respond".split())
CONTAINERS = frozenset("aside center details dialog div dl figure footer form header menu nav ol section table ul".split())
#: Start tags that end an open element of the listed kinds, up to the nearest listed scope.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
_WORDS = re.compile(r"[a-z0-9]+")


class Element:
    __slots__ = ("tag", "dropped", "area", "container", "parts", "digest", "size", "link", "doubtful", "chars", "linked")

    def __init__(self, tag: str, dropped: bool, area: str, container: Element | None):
        self.tag, self.dropped, self.area = tag, dropped, area
        self.container, self.parts, self.digest, self.size = container, [], 0, 0
        #: Whether it lies in a link, and the outermost element around it that only links would make an aside.
        self.link, self.doubtful, self.chars, self.linked = False, None, 0, 0

    def is_aside(self) -> bool:
        return self.dropped or self.doubtful is not None and 2 * self.doubtful.linked > self.doubtful.chars


class PageParser(HTMLParser):
    """Collects text blocks in page order with what surrounds them, and a digest per container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", False, "", None)
        self.open, self.current = [root], []
        self.blocks: list[tuple[str, Element]] = []
        self.containers: list[Element] = []

    def flush(self) -> None:
        text = " ".join("".join(self.current).split())
        self.current.clear()
        if text:
            # Text never comes from dropped elements, but one may have opened since.
            top = next(element for element in reversed(self.open) if not element.dropped)
            self.blocks.append((text, top))
            top.parts.append(text)

    def leave(self) -> None:
        element = self.open.pop()
        digest = blake2b("\x1f".join((element.tag, *element.parts)).encode("utf-8", "replace"), digest_size=8).digest()
        element.digest = int.from_bytes(digest, "little", signed=True)
        if self.open:
            self.open[-1].parts.append(digest.hex())

    def close_open(self, tags: set[str], scope: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``scope`` stands before it."""
        for back in range(len(self.open) - 1, 0, -1):
            if self.open[back].tag in tags:
                while len(self.open) > back:
                    self.leave()
                return
            if self.open[back].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.current.append(" ")
            return
        if tag in BLOCKS:
            self.flush()
            self.close_open({"p"}, CONTAINERS | {"article", "main", "td", "th"})
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag in VOID:
            return
        top = self.open[-1]
        area = tag if tag in ("article", "main") and top.area != "article" else top.area
        dropped = top.dropped or tag in DROPPED or (tag == "header" and not area)
        doubtful = False
        if attrs and not dropped and tag not in ("html", "body", "main"):
            named = dict(attrs)
            words = set(_WORDS.findall(" ".join(named.get(key) or "" for key in ("class", "id", "role")).lower()))
            hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
            aside = words & ASIDE_WORDS if tag != "article" else set()
            doubtful = bool(area) and bool(aside) and aside <= WEAK_WORDS
            dropped = hidden or bool(words & COMMENT_WORDS) or bool(aside) and not doubtful
        element = Element(tag, dropped, "" if dropped else area, top if top.tag in CONTAINERS else top.container)
        element.link = top.link or tag == "a"
        element.doubtful = top.doubtful or (element if doubtful else None)
        self.open.append(element)
        if tag in CONTAINERS:
            self.containers.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        scope = frozenset() if tag in BLOCKS else BLOCKS
        self.close_open({tag}, scope)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.dropped:
            return
        self.current.append(data)
        if top.doubtful is not None:
            size = len(data.strip())
            top.doubtful.chars += size
            top.doubtful.linked += size * top.link

    def finish(self) -> None:
        self.close()
        self.flush()
        while self.open:
            self.leave()


def parse(html: str) -> PageParser:
    parser = PageParser()
    parser.feed(html)
    parser.finish()
    return parser


def _around(element: Element) -> Iterator[Element]:
    """Containers that hold the element, innermost first."""
    at = element if element.tag in CONTAINERS else element.container
    while at is not None:
        yield at
        at = at.container


def article_blocks(page: PageParser) -> list[tuple[str, Element]]:
    """Blocks that the page's own markup leaves: those in articles, else in its main part, else all."""
    kept = [(text, element) for text, element in page.blocks if not element.is_aside()]
    for area in ("article", "main"):
        if inside := [block for block in kept if block[1].area == area]:
            return inside
    return kept


def main_text(html: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Article text of one page, one line per block, without subtrees whose digest is in ``template``.

    A subtree that holds most of the article is the article, and stays.
    """
    blocks = article_blocks(parse(html))
    if template:
        total = sum(len(text) for text, _ in blocks)
        for text, element in blocks:
            for container in _around(element):
                container.size += len(text)
        blocks = [
            (text, element)
            for text, element in blocks
            if not any(x.digest in template and 2 * x.size <= total for x in _around(element))
        ]
    return "\n".join(text for text, _ in blocks)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    found = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(found, F.lit(""))


def page_templates(pages: DataFrame, min_articles: int = 5, min_share: float = 0.05) -> DataFrame:
    """Per ``host`` and ``page``, the digests of its subtrees that are template of the site.

    Those are found beside at least ``min_articles`` different articles and
    ``min_share`` of the host's: on a large site, lists and tables of the articles
    themselves recur now and then. Copies of one article on several pages count
    once, so what recurs with them is not taken for template. Pages without a host
    have none.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "html"):
                rows, subtrees, articles = [], [], []
                for row, text in enumerate(texts):
                    page = parse(text)
                    own = blake2b("\n".join(x for x, _ in article_blocks(page)).encode("utf-8", "replace"), digest_size=8)
                    found = {None, *(x.digest for x in page.containers if x.parts)}  # None counts the articles themselves
                    rows += [row] * len(found)
                    subtrees += found
                    articles += [int.from_bytes(own.digest(), "little", signed=True)] * len(found)
                held = part.select(["host", "page"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*held.columns, pa.array(subtrees, pa.int64()), pa.array(articles, pa.int64())],
                    names=["host", "page", "subtree", "article"],
                )

    with StepTables(pages.sparkSession, "page_subtrees") as steps:
        rows = pages.where(F.col("host") != "").select("host", "page", "html")
        seen = steps.store(rows.mapInArrow(digests, "host string, page long, subtree long, article long"))
        counts = seen.select("host", "subtree", "article").distinct().groupBy("host", "subtree").count()
        counts = steps.store(counts.where(F.col("count") >= min_articles))
        totals = counts.where("subtree IS NULL").select("host", F.col("count").alias("articles"))
        templates = counts.join(totals, "host").where(F.col("count") >= min_share * F.col("articles")).select("host", "subtree")
        found = seen.join(templates, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))
        return stored(found, fresh_area(pages.sparkSession, "page_templates"))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html", min_articles: int = 5) -> DataFrame:
    """Add ``text``, the main text of every page (empty if it has none).

    Null markup reads as empty. A column named ``text`` is replaced.
    """
    original = [name for name in pages.columns if name.lower() != "text"]
    pages, names = tx.set_apart(pages.select(*(F.col(f"`{name}`") for name in original)))
    url, html, kept = names[url], names[html], pages.columns
    rows = pages.select(*(F.col(f"`{name}`") for name in kept), host_of(F.col(url)).alias("host"))
    rows = rows.withColumn("_page", F.xxhash64(html))
    found = page_templates(rows.select("host", F.col("_page").alias("page"), F.col(html).alias("html")), min_articles)
    same = (rows["host"] == found["host"]) & (rows["_page"] == found["page"])
    known = rows.join(found, same, "left").select(*(rows[f"`{name}`"] for name in kept), "template")
    schema = StructType([*known.drop("template").schema.fields, StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, html):
                templates = part.column("template").to_pylist()
                made = [main_text(value, set(own or ())) for value, own in zip(texts, templates, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(made, pa.string())], names=[*kept, "text"])

    return known.mapInArrow(extract, schema).toDF(*original, "text")
