"""Main text of web pages by a style tree for each site.

Pages of one host follow the same templates. All their element trees are merged
into one style tree, whose nodes are paths of elements with their classes. A node is
important as far as it differs from page to page: in its texts (content) and in the
elements below it (presentation), measured by entropy from 0 (the same everywhere)
to 1 (new each time). A branch is as important as its nodes are on average, and
unimportant branches are removed from each page.

Some parts say something new on each page and are still not the article, such as
adverts, forms or reader comments. Names and elements that stand for them make a
branch unimportant too. No branch that holds the article is ever removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.copies import HOT_SHARE
from costlens.session import materialize

# Elements that end a line of text only where they are a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text for readers.
SILENT = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template textarea title video".split()
)
# Elements for other things than the article.
APART = frozenset("aside dialog footer form header menu nav".split())
# Classes, ids and roles for such things: alone or at the head of a longer name (`ad-box`) ...
APART_HEADS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter pagination popup "
    "replies respond sidebar sponsor sponsored subscribe toolbar widget".split()
)
# ... and those that also occur in names of other things, so that only the whole name counts.
APART_NAMES = APART_HEADS | frozenset(
    "banner consent form login modal notice notices promo promotion related search share sharing signup social".split()
)
NAME_END = re.compile(r"[-_:0-9]")
# A start tag of one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
# Elements that end an open one of their own kind.
REPEATED = frozenset("li dt dd tr td th".split())

# How text is taken: as it is, not at all, or not until the next block begins.
HEARD, SILENCED, PAUSED = range(3)
# Elements below this level count as part of the one they are in.
MAX_LEVEL = 64
# A branch with less importance is removed, if it occurs on two pages at least.
MIN_IMPORTANCE = 0.3
# Articles of one site may share a heading or a sentence. Inside an article, only
# what is constant on many pages is removed.
MIN_ARTICLE_IMPORTANCE = 0.02
MIN_ARTICLE_PAGES = 10
# What text in a branch apart counts when the article is looked for.
APART_WEIGHT = 0.1
# Pages of a large site that meet in one task.
SITE_PAGES = 10_000


@dataclass
class Element:
    """A block-level element of a page."""

    parent: int
    tag: str
    node: int  # its node in the site's style tree
    level: int
    apart: bool
    main: bool
    layout: list[str] = field(default_factory=list)


def is_apart(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element's kind or names stand for something else than the article."""
    names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role")).lower().split()
    return (
        tag in APART
        or "hidden" in attrs
        or any(name in APART_NAMES or NAME_END.split(name, maxsplit=1)[0] in APART_HEADS for name in names)
    )


class Page(HTMLParser):
    """A page's elements in order, and its blocks of text with the element that each is in."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "", 0, 0, False, False)]
        self.blocks: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int, int]] = [("", 0, HEARD)]  # tag, element, how its text is taken
        self.text: list[str] = []
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.stack[-1][1], text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.text.append("\n")
        if tag in ENDS_PARAGRAPH and any(open_tag == "p" for open_tag, _, _ in self.stack):
            self.leave("p")
        elif tag in REPEATED and self.stack[-1][0] == tag:
            self.leave(tag)
        if tag in VOID:
            return
        _, parent, taken = self.stack[-1]
        given = dict(attrs)
        if tag in SILENT:
            taken = SILENCED
        elif taken != SILENCED and tag in INLINE:
            taken = PAUSED if is_apart(tag, given) else taken
        elif taken == PAUSED:
            taken = HEARD
        if tag in INLINE or tag in SILENT or self.elements[parent].level == MAX_LEVEL:
            self.stack.append((tag, parent, taken))
            return
        above, name = self.elements[parent], f"{tag}.{given.get('class') or ''}"
        if above.layout[-1:] != [name]:  # a run of equal elements is one
            above.layout.append(name)
        apart = is_apart(tag, given)
        main = tag in ("article", "main") or given.get("role") == "main"
        node = _hash(f"{above.node}/{name}")
        self.elements.append(Element(parent, tag, node, above.level + 1, apart, main and not apart))
        self.stack.append((tag, len(self.elements) - 1, taken))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(open_tag == tag for open_tag, _, _ in self.stack):
            self.leave(tag)

    def leave(self, tag: str) -> None:
        while self.stack.pop()[0] != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.stack[-1][2] == HEARD:
            self.text.append(data)

    def _masses(self, weights: list[float]) -> list[float]:
        """The weighted characters in each element and below it."""
        mass = [0.0] * len(self.elements)
        for at, text in self.blocks:
            mass[at] += len(text) * weights[at]
        for at in range(len(mass) - 1, 0, -1):
            mass[self.elements[at].parent] += mass[at]
        return mass

    def article(self) -> int:
        """The element that holds the article: the largest marked as such, or else
        the innermost with more than half of the page's text."""
        mass = self._masses([1.0] * len(self.elements))
        for kind in ("article", None):
            marked = [at for at, e in enumerate(self.elements) if e.main and mass[at] and kind in (None, e.tag)]
            if marked:
                return max(marked, key=lambda at: (mass[at], -at))
        weights = [1.0]
        for element in self.elements[1:]:
            weights.append(APART_WEIGHT if element.apart else weights[element.parent])
        mass = self._masses(weights)
        return max(at for at in range(len(mass)) if 2 * mass[at] > mass[0] or at == 0)

    def kept(self, unimportant: frozenset[int] = frozenset(), constant: frozenset[int] = frozenset()) -> list[bool]:
        """Which elements stay, if branches at nodes in `unimportant` go, and inside the article those in `constant`."""
        article = self.article()
        holds, at = set(), article
        while at >= 0:
            holds.add(at)
            at = self.elements[at].parent

        def judged(constant: frozenset[int]) -> list[bool]:
            stays, inside = [], []
            for at, element in enumerate(self.elements):
                within = at != article and at > 0 and (inside[element.parent] or element.parent == article)
                inside.append(within)
                removed = element.node in (constant if within else unimportant) or (
                    element.apart and not (within and element.tag == "header")
                )
                stays.append(at in holds or stays[element.parent] and not removed)
            return stays

        def size(stays: list[bool]) -> int:
            return sum(len(text) for at, text in self.blocks if stays[at])

        some = judged(constant)
        # Where an article itself is repeated on many pages, its parts are no template.
        every = judged(frozenset()) if constant else some
        return some if 2 * size(some) >= size(every) else every


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def page_nodes(page: Page) -> set[tuple[int, str, int]]:
    """What a page says about its site's style tree: (node, kind, value).

    Kinds are `text` and `layout`, with a hash of what the node holds here, and
    `above`, with each node that it is part of. Parts that go by their names stay out.
    """
    stays, found = page.kept(), set()
    nodes = [element.node for element in page.elements]
    above: list[set[int]] = []
    for at, element in enumerate(page.elements):
        above.append({nodes[at]} | (above[element.parent] if at else set()))
        if stays[at] and at:
            found |= {(nodes[at], "above", other) for other in above[at]}
            if element.layout:
                found.add((nodes[at], "layout", _hash("/".join(element.layout))))
    return found | {(nodes[at], "text", _hash(text)) for at, text in page.blocks if stays[at] and at}


def host_of(url: str) -> Column:
    """The host of a web address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_trees(pages: DataFrame) -> DataFrame:
    """The importance of every branch of every site's style tree: host, node, pages, importance.

    `pages` has host and html. Copies of a page count once.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rows = [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = page_nodes(Page(html))
                page = _hash(html or "")
                # A node's place is the same on every page.
                rows += [(*node, 0 if node[1] == "above" else page) for node in found]
                hosts += [host] * len(found)
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *map(pa.array, columns, kinds)],
                names=["host", "node", "kind", "value", "page"],
            )

    merged = materialize(
        pages.select("host", "html")
        .mapInArrow(nodes, "host string, node long, kind string, value long, page long")
        .distinct()
        .groupBy("host", "node", "kind", "value")
        .agg(F.count("*").alias("n")),
        "style-trees",
    )
    # Of as many pages as have the node, how evenly do they spread over its values?
    own = merged.where("kind <> 'above'").groupBy("host", "node", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("repeated")
    )
    varies = F.when(F.col("pages") > 1, 1 - F.col("repeated") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    above = merged.where("kind = 'above'").select("host", "node", F.col("value").alias("branch"))
    return (
        own.withColumn("importance", varies)
        .join(above, ["host", "node"])
        .groupBy("host", F.col("branch").alias("node"))
        .agg(
            F.max("pages").alias("pages"),
            (F.sum(F.col("pages") * F.col("importance")) / F.sum("pages")).alias("importance"),
        )
    )


def removed_nodes(trees: DataFrame) -> DataFrame:
    """Per host, the branches to remove: `unimportant` outside and `constant` inside of articles."""
    constant = (F.col("importance") < MIN_ARTICLE_IMPORTANCE) & (F.col("pages") >= MIN_ARTICLE_PAGES)
    return (
        trees.where((F.col("importance") < MIN_IMPORTANCE) & (F.col("pages") > 1))
        .groupBy("host")
        .agg(
            F.collect_list("node").alias("unimportant"),
            F.collect_list(F.when(constant, F.col("node"))).alias("constant"),
        )
    )


def extract_text(
    pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id"
) -> DataFrame:
    """The main text of every page: key, url, text and n_chars (code points).

    Character references are decoded and white space inside a block becomes one
    space; blocks follow each other in page order, one to a line. Null and
    empty pages, and pages without an article, have an empty text. Pages without
    a host are treated as one site. Repeated rows are kept.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host_of(url).alias("host")
    )
    removed = materialize(removed_nodes(style_trees(rows)), "removed-nodes")
    # Pages of a large site are dealt over several tasks; few sites can be so large.
    sites = materialize(rows.groupBy("host").agg(F.count("*").alias("pages")), "sites")
    large = sites.where(F.col("pages") > F.lit(HOT_SHARE * rows.count())).select(
        F.col("host").alias("site"), F.ceil(F.col("pages") / SITE_PAGES).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("html"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    dealt = rows.join(F.broadcast(large), F.col("host") == F.col("site"), "left").select("key", "url", "html", "host", part)
    lists = removed.join(F.broadcast(large), F.col("host") == F.col("site"), "left").select(
        "host", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "unimportant", "constant"
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, *lists in zip(*(batch.column(i) for i in (2, 3, 4)), strict=True):
                page = Page(html.as_py())
                stays = page.kept(*(frozenset(nodes.as_py() or ()) for nodes in lists))
                texts.append("\n".join(text for at, text in page.blocks if stays[at]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"]
            )

    kind = rows.schema["key"].dataType.simpleString()
    found = (
        dealt.join(lists, ["host", "part"], "left")
        .select("key", "url", "html", "unimportant", "constant")
        .mapInArrow(extract, f"key {kind}, url string, text string")
    )
    return found.select(
        F.col("key").alias(key), "url", "text", F.length("text").cast("long").alias("n_chars")
    )
