"""Main text of web pages, by a style tree per site.

The pages of a site share their layout.  Their elements are merged into one tree,
where a node stands for the same place in the same presentation on every page.
A node whose text and inner presentation differ from page to page, by entropy,
matters; one that repeats itself is a menu, a notice or another part of the
layout.  Sites with few pages lean on the tree of all sites, and names such as
"nav" or "comments" lower a node's weight.  Branches of low importance are left
out of every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import BROADCAST_ROWS, read_table, stored

LEAST_IMPORTANCE = 0.5
# Importance of a node counts for this share where its name says that it isn't part of the article.
NAMED_WEIGHT = 0.4
# The tree of all sites counts as much as this number of a site's own pages.
OTHER_SITES = 10
# Elements nested deeper belong to the node of their ancestor, as browsers limit nesting too.
NODE_DEPTH = 24
STACK_DEPTH = 512

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre
    search section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
# Elements whose content is no markup, and never shown as text.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe", "xmp")}
# Blocks of running text: however many follow each other, they are one node.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th option".split())
# What a start tag ends, and the elements that keep it from ending more.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
ARTICLE = frozenset(["article", "main"])
# Elements that are no part of an article by their meaning.
APART = frozenset("""nav footer aside form menu dialog search button select noscript template object canvas svg math
    audio video""".split())
# Words in a class, id or role that say the same.
APART_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search form
    share sharing social comment comments reply replies respond disqus discussion sidebar rail menu nav navigation navbar
    breadcrumb breadcrumbs toolbar topbar footer complementary contentinfo related recommended recommendations pagination
    pager widget widgets skip""".split())
HEADER_NAMES = frozenset(["header", "masthead"])

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    # The nodes that this element's text belongs to, outermost first.
    nodes: tuple[int, ...] = ()
    named: bool = False
    within_article: bool = False
    style: int = 0
    last_child: str = ""
    seen: dict[str, int] = field(default_factory=dict)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed & 0xFFFFFFFF) >> 1


class PageReader:
    """Walks through a page: `read` yields the nodes and text of every run of text,
    and None where a block ends.  `styles` then holds each node with the hash of
    its children's presentations, and `named` the nodes named as no article.

    Missing end tags, unclosed quotes and a cut-off page are read as browsers do.
    """

    def __init__(self) -> None:
        self.styles: set[tuple[int, int]] = set()
        self.named: set[int] = set()
        self.open: list[Element] = []

    def read(self, html: str) -> Iterator[tuple[tuple[int, ...], str] | None]:
        self.open = [Element("")]
        at, tag_at, quoted = 0, 0, True
        while True:
            start = html.find("<", tag_at)
            if start < 0:
                break
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                end = len(html) if end < 0 else end + 3
                tag = None
            elif html[start + 1:start + 2] in ("!", "?") or re.match(r"</[^a-zA-Z]", html[start:start + 3]):
                end = html.find(">", start)
                end = len(html) if end < 0 else end + 1
                tag = None
            elif html[start + 1:start + 2].isascii() and html[start + 1:start + 2].isalpha() or html.startswith("</", start):
                tag = _TAG.match(html, start) if quoted else None
                if tag is None:
                    # A quote that never ends: from here on, tags end at the next ">".
                    quoted = False
                    tag = _PLAIN_TAG.match(html, start)
                end = tag.end() if tag else len(html)
            else:
                tag_at = start + 1
                continue
            if start > at:
                yield self.open[-1].nodes, unescape(html[at:start])
            at = tag_at = end
            if tag is None:
                continue
            name = tag[2].lower()
            if name == "br":
                yield self.open[-1].nodes, " "
            elif name in BLOCKS:
                yield None
            if tag[1]:
                self._close(name)
            elif name in RAW:
                last = RAW[name].search(html, end)
                at = tag_at = last.start() if last else len(html)
            elif name not in VOID:
                self._start(name, tag[3])
        if at < len(html):
            yield self.open[-1].nodes, unescape(html[at:])
        while self.open:
            self._pop()

    def _start(self, name: str, attributes: str) -> None:
        if name in ENDS:
            ended, kept_by = ENDS[name]
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in ended:
                    self._pop_to(k)
                if k >= len(self.open) or self.open[k].tag in kept_by:
                    break
        elif name in BLOCKS:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == "p":
                    self._pop_to(k)
                    break
                if self.open[k].tag in BLOCKS:
                    break
        if len(self.open) >= STACK_DEPTH:
            return
        parent = self.open[-1]
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if "=" in attributes else {}
        element = Element(name, parent.nodes, parent.named, parent.within_article or name in ARTICLE)
        if (names or name in BLOCKS or name in APART) and name not in ("html", "body", "head"):
            self._place(element, parent, names)
        self.open.append(element)

    def _place(self, element: Element, parent: Element, names: dict[str, str]) -> None:
        """Find the element's node, by its presentation and its place among its siblings."""
        words = [w.lower() for value in names.values() for w in _WORD.findall(value)]
        label = " ".join([element.tag, *words])
        if label != parent.last_child:
            parent.style, parent.last_child = _hash(label, parent.style), label
        if element.tag not in RUNNING:
            nth = parent.seen[label] = parent.seen.get(label, 0) + 1
            label = f"{label} {nth}"
        apart = element.tag in APART or not APART_NAMES.isdisjoint(words)
        if not parent.within_article and element.tag not in ARTICLE:
            apart |= element.tag in HEADER_NAMES or not HEADER_NAMES.isdisjoint(words)
        if element.tag in ARTICLE and not apart and not parent.named:
            # The article stands for itself, whatever the layout wraps around it.
            element.nodes = (_hash(label),)
        elif len(parent.nodes) < NODE_DEPTH:
            element.nodes = (*parent.nodes, _hash(label, parent.nodes[-1] if parent.nodes else 0))
        if apart:
            self.named.add(element.nodes[-1])
            # Some sites wrap a form around the whole page.
            element.named |= element.tag != "form"

    def _close(self, name: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == name:
                self._pop_to(k)
                return
            if name not in BLOCKS and self.open[k].tag in BLOCKS:
                return

    def _pop_to(self, k: int) -> None:
        while len(self.open) > k:
            self._pop()

    def _pop(self) -> None:
        element = self.open.pop()
        if element.nodes and (not self.open or self.open[-1].nodes != element.nodes):
            self.styles.add((element.nodes[-1], element.style))


PAGE, TEXT, STYLE = 0, 1, 2


def page_features(html: str) -> tuple[set[tuple[int, bool, int, int]], int]:
    """What a page adds to the tree, and the hash of its longest text.

    Each feature has a node, whether that is named as no article, a kind (`PAGE`
    once per node, `TEXT` or `STYLE`) and the hash of the text or style."""
    reader, found, longest = PageReader(), set(), ""
    for run in reader.read(html):
        if run and (text := " ".join(run[1].split())):
            found.update((node, TEXT, _hash(text)) for node in run[0])
            longest = max(longest, text, key=lambda t: (len(t), t))
    found.update((node, STYLE, style) for node, style in reader.styles)
    found.update([(node, PAGE, 0) for node in {node for node, _, _ in found}])
    return {(node, node in reader.named, kind, value) for node, kind, value in found}, _hash(longest)


def article_text(html: str, removed: set[int]) -> str:
    """The page's blocks outside of the removed nodes, one per line."""
    blocks, block = [], []
    for run in PageReader().read(html):
        if run is None:
            blocks.append("".join(block))
            block.clear()
        elif removed.isdisjoint(run[0]):
            block.append(run[1])
    blocks.append("".join(block))
    return "\n".join(text for b in blocks if (text := " ".join(b.split())))


def site(url: Column) -> Column:
    """A number for the host of a URL; pages without one form a site of their own."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.xxhash64(F.lower(host))


def _features(batches):
    names = ["site", "article", "node", "named", "kind", "value"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int64()]
    for batch in batches:
        columns = [[] for _ in names]
        for at, html in zip(batch.column("site").to_pylist(), batch.column("html")):
            features, article = page_features(html.as_py() or "")
            for feature in features:
                for column, value in zip(columns, (at, article, *feature)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _importance(tree: DataFrame, by: list[str]) -> DataFrame:
    """Pages and importance per node, from the pages of each of its texts and styles.

    The importance is the larger of two: one less the mean entropy of the texts
    over the pages (0 for those on one page only, 1 for those on all), and the
    entropy of the inner presentations.  Both are measured against even spread
    over all pages; on one page, everything is important.
    """
    def total(kind: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0.0))

    log = F.log(F.col("pages").cast("double"))
    sums = tree.groupBy(*by).agg(
        total(PAGE, F.col("pages")).alias("all"), total(TEXT, log).alias("spread"), total(TEXT, F.lit(1.0)).alias("texts"),
        total(STYLE, F.col("pages") * log).alias("styled"), total(STYLE, F.col("pages")).alias("styles"))
    texts = F.when(F.col("texts") > 0, 1 - F.col("spread") / F.col("texts") / F.log("all")).otherwise(0.0)
    styles = F.when(F.col("styles") > 0, (F.log("styles") - F.col("styled") / F.col("styles")) / F.log("all")).otherwise(0.0)
    return sums.select(*by, F.col("all").alias("pages"),
                       F.when(F.col("all") > 1, F.greatest(texts, F.least(styles, F.lit(1.0)))).otherwise(1.0).alias("importance"))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """The nodes of each site that are no part of its articles: site, node.

    Pages with the same longest text count once, so copies of an article do not
    make it look like part of the layout.
    """
    node = ["node", "named"]
    features = pages.select(site(F.col("url")).alias("site"), "html").mapInArrow(
        _features, "site long, article long, node long, named boolean, kind int, value long")
    tree = stored(features.distinct().groupBy("site", *node, "kind", "value").agg(F.count("*").alias("pages")), "style_tree")
    own = _importance(tree, ["site", *node])
    everywhere = _importance(tree.groupBy(*node, "kind", "value").agg(F.sum("pages").alias("pages")), node).select(
        *node, ((F.col("pages") * F.col("importance") + OTHER_SITES) / (F.col("pages") + OTHER_SITES)).alias("usual"))
    importance = (F.col("pages") * F.col("importance") + OTHER_SITES * F.col("usual")) / (F.col("pages") + OTHER_SITES)
    weight = F.when(F.col("named"), NAMED_WEIGHT).otherwise(1.0)
    return own.join(everywhere, node).where(importance * weight < LEAST_IMPORTANCE).select("site", "node")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of `pages` (page_id, url, html): page_id, url, text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break.  Null and empty pages, and those
    without an article, give an empty text; repeated rows give one each.
    """
    removed = stored(unimportant_nodes(pages), "removed_nodes")
    per_site = removed.groupBy("site").agg(F.collect_set("node").alias("removed"))
    if removed.count() <= BROADCAST_ROWS:
        per_site = F.broadcast(per_site)

    def extract(batches):
        for batch in batches:
            texts, known = [], {}
            for at, nodes, html in zip(batch.column("site").to_pylist(), batch.column("removed"), batch.column("html")):
                if at not in known:
                    known[at] = frozenset(nodes.as_py() or ())
                texts.append(article_text(html.as_py() or "", known[at]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    schema = pages.select("page_id", "url").withColumn("text", F.lit("")).schema
    return (pages.select("page_id", "url", "html", site(F.col("url")).alias("site")).join(per_site, "site", "left")
            .mapInArrow(extract, schema))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return (main_texts(read_table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
