"""The article of a web page, found by merging all pages of its site.

Pages of one host share a tree of styles: elements that stand at the same place of the same
layout are one node. A node matters more the more its layout and its text differ from page to
page. Menus, notices and footers hardly change, articles do. Since some adverts and menus also
change on every page, the names of elements and their classes count as evidence too. Branches
that matter little are cut from each page, and what is left is its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table, written

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^<>]*+(?:>|\Z)""", re.DOTALL)
#: Elements that start a new block of text; all others are part of the text around them.
BLOCKS = frozenset("""html body main article section aside nav header footer div p h1 h2 h3 h4 h5 h6 hgroup address blockquote pre figure figcaption
    ul ol menu li dl dt dd table caption thead tbody tfoot tr td th form fieldset legend details summary dialog search center hr""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Blocks that are no branch of their own but part of the one that holds them.
PARAGRAPHS = HEADINGS | frozenset("p li dt dd td th tr caption address blockquote pre figcaption legend summary".split())
#: Elements that are nested deeper count as part of the one around them, as in browsers.
DEEPEST = 512
#: Elements whose contents aren't text of the page. Text after one that is never closed: lost for the first four.
UNREAD = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "select", "button")
#: An element that is still open when one of these starts ends there, unless a container comes between.
ENDS_OPEN = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}
#: Elements and words in their class, id or role that say what a branch is for.
CONTENT = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "aside", "footer", "header", "form", "dialog", "menu", "search"])
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Below this many pages with a node, its site says nothing about it.
LEAST_PAGES = 5
#: Branches with less than this part of the page's highest importance go.
KEPT_SHARE = 0.6


@dataclass(eq=False)
class Element:
    name: str
    words: frozenset[str] = frozenset()
    parent: Element | None = None
    children: list[Element] = field(default_factory=list)
    first: int = 0  # its blocks of text: [first, last)
    last: int = 0
    node: int = 0
    evidence: int = 0  # 1 for content, -1 for other things, by its names
    branch: Element | None = None  # the branch that its text belongs to
    aside: bool = False

    @property
    def label(self) -> str:
        return " ".join([self.name, *sorted(self.words)])


def words_in(attributes: str) -> frozenset[str]:
    """Lower-case words in the class, id and role of a tag."""
    values = " ".join("".join(v) for v in ATTRIBUTE.findall(attributes))
    return frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", values).lower()))


class Page:
    """Elements of a page and its blocks of text, each with the element it stands in."""

    def __init__(self, source: str):
        self.root = Element("html")
        self.elements = [self.root]
        self.texts: list[str] = []
        self.owners: list[Element] = []
        self._open, self._text, self._endless = [self.root], [], set()
        at = 0
        while tag := MARKUP.search(source, at):
            self._read(source[at:tag.start()])
            at = tag.end()
            if name := (tag[2] or "").lower():
                at = self._tag(source, at, name, bool(tag[1]), tag[3])
        self._read(source[at:])
        self._end_block()
        while self._open:
            self._close()
        self._weigh()

    def _read(self, text: str) -> None:
        if text:
            self._text.append(html.unescape(text) if "&" in text else text)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.texts.append(text)
            self.owners.append(self._open[-1])
        self._text = []

    def _close(self) -> None:
        self._open.pop().last = len(self.texts)

    def _tag(self, source: str, at: int, name: str, ends: bool, attributes: str) -> int:
        """Take in one tag and return where to read on."""
        if name in UNREAD:
            if ends:
                return at
            end = None if name in self._endless else re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(source, at)
            if end:
                return end.end()
            self._endless.add(name)
            return len(source) if name in UNREAD[:4] else at
        if name == "br":
            self._text.append(" ")
        if name not in BLOCKS:
            return at
        self._end_block()
        if ends:
            wanted = HEADINGS if name in HEADINGS else {name}
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].name in wanted:
                    while len(self._open) > k:
                        self._close()
                    break
                if self._open[k].name in ("td", "th", "caption") and name not in ("table", "thead", "tbody", "tfoot", "tr"):
                    break
            return at
        if name in ("html", "hr"):
            return at
        if self._open[-1].name == "p" or self._open[-1].name in HEADINGS and name in HEADINGS:
            self._close()
        if name in ENDS_OPEN:
            closed, stops = ENDS_OPEN[name]
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].name in closed:
                    while len(self._open) > k:
                        self._close()
                    break
                if self._open[k].name in stops:
                    break
        if len(self._open) >= DEEPEST:
            return at
        element = Element(name, words_in(attributes) if attributes else frozenset(), self._open[-1], first=len(self.texts))
        self._open[-1].children.append(element)
        self.elements.append(element)
        self._open.append(element)
        return at

    def _weigh(self) -> None:
        """Give each element its node in the site's tree, what its names say and its branch."""
        holding: set[Element] = set()  # elements around the page's main part can't be asides
        for element in (next((e for e in self.elements if e.name == n), None) for n in ("main", "article", "h1")):
            while element and element.parent:
                element = element.parent
                if element.name not in ASIDE or element.name == "form":
                    holding.add(element)
        for element in self.elements:
            up = element.parent or element
            in_content = up.branch is not None and up.branch.evidence > 0
            named = element.name in ASIDE and not (element.name == "header" and in_content)
            if element not in holding and element.name not in ("html", "body", "main") and (named or element.words & ASIDE_WORDS):
                element.evidence = -1
            elif element.name in CONTENT:
                element.evidence = 1
            element.aside = up.aside or element.evidence < 0
            is_branch = element is up or element.evidence or not up.branch.evidence and element.name not in PARAGRAPHS
            element.branch = element if is_branch else up.branch
            layout = layout_number(element)
            for k, child in enumerate(element.children):
                child.node = xxhash.xxh3_64_intdigest(f"{element.node} {layout} {k} {child.label}") >> 1

    def main_text(self, variety: dict[int, float]) -> str:
        """The blocks that are left without asides and branches of low importance, one a line.

        ``variety`` says how much nodes of the site change, from 0 to 1; others count as 1.
        """
        importance = [-1.0 if o.aside else variety.get(o.branch.node, 1.0) + o.branch.evidence for o in self.owners]
        least = max(0.0, KEPT_SHARE * max(importance, default=0))
        return "\n".join(text for text, value in zip(self.texts, importance) if value >= least)


def layout_number(element: Element) -> int:
    return xxhash.xxh3_64_intdigest("/".join(c.label for c in element.children)) >> 1


NODES = "host string, node long, kind int, value long"
HOST = r"(?s)^.*?://([^/?#]*)"


def site_variety(pages: DataFrame) -> DataFrame:
    """How much each node of a host's merged pages changes: host, nodes and their variety (0 to 1).

    The mean of two entropies: of its texts and, if it has children, of their layouts. Both are 1 if
    every page has its own and 0 if all have the same.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = Page(source.as_py() or "")
                for e in page.elements:
                    if e.branch is not e:
                        continue
                    if e.children:
                        rows.append((host, e.node, 0, layout_number(e)))
                    rows.append((host, e.node, 1, xxhash.xxh3_64_intdigest("\n".join(page.texts[e.first:e.last])) >> 1))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64()))],
                                             names=["host", "node", "kind", "value"])

    n = F.col("n")
    entropy = (F.log(F.sum("n")) - F.sum(n * F.log(n)) / F.sum("n")) / F.log(F.sum("n"))
    return (pages.select("host", "html").mapInArrow(read, NODES)
            .groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
            .groupBy("host", "node", "kind").agg(F.sum("n").alias("pages"), entropy.alias("entropy")).where(F.col("pages") >= LEAST_PAGES)
            .groupBy("host", "node").agg(F.avg("entropy").alias("variety"))
            .groupBy("host").agg(F.collect_list(F.struct("node", "variety")).alias("nodes")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The text of every page without menus, headers, footers, adverts and other branches that matter little.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Every row gives one
    row. White space inside a block becomes one space, blocks are joined by a newline. Null and empty
    pages have an empty text. Pages without a host in their URL count as one site.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites: dict[str, dict[int, float]] = {}
        for batch in batches:
            texts = []
            for host, source, nodes in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("nodes")):
                if host not in sites:
                    sites[host] = {x["node"]: x["variety"] for x in nodes.as_py() or ()}
                texts.append(Page(source.as_py() or "").main_text(sites[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"))
    sites = written(site_variety(pages), "site-trees")
    return (pages.join(sites, "host", "left").select("page_id", "url", "html", "host", "nodes")
            .mapInArrow(read, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page in ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
