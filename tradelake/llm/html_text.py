"""Main text of web pages, chosen block by block with a small decision tree.

A page is cut into flat blocks of text. Each is described by its word count and link density,
those of the blocks before and after it, and the kind of elements around it. A decision tree
fitted on a few labelled pages tells article text from menus, adverts, notices and comments.

Character references are decoded, white space inside a block becomes one space, and the
chosen blocks are joined in page order by an empty line. Nothing is cut. Null and empty pages,
and pages without article text, give an empty text. Unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradelake.llm.common import bound_batches
from tradelake.llm.trees import predict, rules

NO_TEXT = {"script", "style", "title", "template", "noscript", "svg", "iframe", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label"),
    *("mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt"),
    *("u", "var", "br", "wbr", "img"),
}
# These end an open element of the same name that lies in the same container.
REPEATED = {"p", "li", "dt", "dd", "tr", "td", "th"}
CONTAINERS = {"div", "article", "section", "main", "ul", "ol", "dl", "table", "nav", "aside", "header", "footer", "body"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
AROUND_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disclaimer "
    "footer header login masthead menu modal nav navbar navigation newsletter notice popup promo related reply "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside those in a name; "has-sidebar" or "comments-open" only describe a page.
BESIDE_NAMES = set(
    "area article articles bar block body bottom box button buttons col column container content entry form gdpr group icons "
    "info inner item items latest left links list main more page panel policy post posts reader readers recent right section "
    "signup site slot stories story text top user users wrap wrapper".split()
)
TAG_BEGIN = re.compile("<[a-zA-Z/!?]")
ARTICLE_NAMES = set("article body content entry main post story text".split())


@dataclass(frozen=True, eq=False)
class Around:
    """An open element that usually lies around articles, and the next one outside it."""

    outer: Around | None
    tag: str

    def __post_init__(self):
        outer = self.outer
        object.__setattr__(self, "depth", 1 + (outer.depth if outer else 0))
        object.__setattr__(self, "only_forms", self.tag == "form" and (outer is None or outer.only_forms))


@dataclass
class Block:
    """A run of text without an element boundary inside, and what encloses it."""

    text: str
    linked: int
    around: Around | None
    article: int
    heading: int
    in_article: bool

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def link_density(self) -> float:
        return self.linked / len(self.text)


def names_surroundings(name: str) -> bool:
    """Whether a whole class, id or role names a part of the page around its article."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & AROUND_NAMES) and words <= AROUND_NAMES | BESIDE_NAMES


class _Blocks(HTMLParser):
    """Collects a page's blocks while keeping track of the open elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[int, ...]]] = []
        self.depth = {"silent": 0, "link": 0, "around": 0, "article": 0, "heading": 0}
        self.around: list[Around | None] = [None]
        self.counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        """An unclosed comment hides the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as ``<![if IE]>`` are skipped like comments, whatever their name."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            depth = self.depth
            linked, around = min(self.linked, len(text)), self.around[-1]
            in_article = any(self.counts.get(tag) for tag in ARTICLE)
            self.blocks.append(Block(text, linked, around, depth["article"], depth["heading"], in_article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in REPEATED and self.counts.get(tag):
            self.close_repeated(tag)
        whole = [n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").lower().split()]
        names = {word for name in whole for word in re.split(r"[^a-z]+", name)}
        named = tag not in ("html", "body") and any(map(names_surroundings, whole))
        own_header = tag == "header" and not self.depth["article"]
        marks = (
            tag in NO_TEXT,
            tag == "a",
            tag in AROUND or own_header or named,
            tag in ARTICLE or bool(names & ARTICLE_NAMES),
            tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        )
        self.open.append((tag, marks))
        if marks[2]:
            self.around.append(Around(self.around[-1], tag))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        for name, mark in zip(self.depth, marks, strict=True):
            self.depth[name] += mark

    def close_repeated(self, tag: str) -> None:
        for back in range(len(self.open) - 1, -1, -1):
            if self.open[back][0] == tag:
                self.close_to(back)
                return
            if self.open[back][0] in CONTAINERS:
                return

    def close_to(self, back: int) -> None:
        while len(self.open) > back:
            tag, marks = self.open.pop()
            self.counts[tag] -= 1
            if marks[2]:
                self.around.pop()
            for name, mark in zip(self.depth, marks, strict=True):
                self.depth[name] -= mark

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts.get(tag):
            back = len(self.open) - 1
            while self.open[back][0] != tag:
                back -= 1
            self.close_to(back)

    def handle_data(self, data: str) -> None:
        if not self.depth["silent"]:
            self.parts.append(data)
            if self.depth["link"]:
                self.linked += len(data.strip())


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a whole page in order."""
    parser = _Blocks()
    # After the last ">" no tag is complete: the page's text ends where the next one begins.
    # Each would otherwise be searched for its end through all that follows.
    whole, end, rest = (html or "").rpartition(">")
    parser.feed(whole + end + TAG_BEGIN.split(rest, maxsplit=1)[0])
    parser.close()
    parser.end_block()
    wrappers = page_wrappers(parser.blocks)
    for block in parser.blocks:
        # An element that encloses the article encloses it with all that lies outside it.
        if block.around in wrappers:
            block.around = None
    return parser.blocks


def page_wrappers(blocks: list[Block]) -> set[Around]:
    """Elements that look like surroundings but enclose the article, such as a form around the page.

    The article's text is sought in article elements, then in what at most forms enclose, then
    in elements named like articles. What encloses its least enclosed, longest block is a wrapper.
    """
    prose = [b for b in blocks if b.link_density < 0.5]
    own = (
        [b for b in prose if b.in_article]
        or [b for b in prose if b.around is None or b.around.only_forms]
        or [b for b in prose if b.article]
    )
    found: set[Around] = set()
    element = min(own, key=lambda b: (b.around.depth if b.around else 0, -len(b.text))).around if own else None
    while element:
        found.add(element)
        element = element.outer
    return found


def features(blocks: list[Block]) -> list[list[float]]:
    """Per block: its words, link density and surroundings, and both of its neighbours'."""
    shape = [(0.0, 0.0), *((float(b.words), b.link_density) for b in blocks), (0.0, 0.0)]
    return [
        [*shape[i + 1], *shape[i], *shape[i + 2], float(b.around is not None), float(b.article > 0), float(b.heading > 0)]
        for i, b in enumerate(blocks)
    ]


@dataclass(frozen=True)
class LabelledPage:
    """A made-up page and its article's blocks."""

    html: str
    main: tuple[str, ...]


LONG = "The river rose over the old stones in spring and the mill turned again for the first time in years"
LABELLED = (
    LabelledPage(
        f"<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class=ad>Buy our new shoes today.</div>"
        f"<article><h1>Spring flood</h1><p>{LONG}.</p><p>Yes.</p><p>{LONG} too.</p></article><footer>&copy; Mill Post</footer>",
        ("Spring flood", f"{LONG}.", "Yes.", f"{LONG} too."),
    ),
    LabelledPage(
        f"<header><a href=/>Mill Post</a> <p>All the news of the valley</p></header><main><h1>Bread</h1><p>Fine.</p>"
        f"<p>{LONG}, <a href=/m>they said</a>.</p></main><aside><h2>Most read</h2><p>{LONG} and more.</p></aside>",
        ("Bread", "Fine.", f"{LONG}, they said."),
    ),
    LabelledPage(
        f"<div id=cookie-notice><p>We use cookies to make this page work and to count our visitors each day.</p></div>"
        f"<div class=content><h2>Mills</h2><p>{LONG}!</p><ul><li>One stone</li><li>Two wheels</li></ul></div>"
        f"<div class=comments><p>{LONG}, I think.</p><p>Nice.</p></div><form><p>Leave your name below</p></form>",
        ("Mills", f"{LONG}!", "One stone", "Two wheels"),
    ),
    LabelledPage(
        f"<a href=/>Home</a> <a href=/x>About us</a><p>{LONG} here.</p><p>{LONG} there.</p><p><a href=/y>Next page</a></p>"
        f"<div class=sidebar><p>{LONG} aside.</p></div><p>Terms apply</p>",
        (f"{LONG} here.", f"{LONG} there."),
    ),
    LabelledPage(
        f"<article><header><h1>Wheels</h1></header><p>Short.</p><p>{LONG}?</p><div class=share><a href=/t>Share this</a></div>"
        f"<section class=comments><p>{LONG}, no.</p></section><p>It ends.</p></article><div class=promo><p>Win a trip.</p></div>",
        ("Wheels", "Short.", f"{LONG}?", "It ends."),
    ),
    LabelledPage(f"<p>{LONG} again.</p><p>{LONG} once more.</p>", (f"{LONG} again.", f"{LONG} once more.")),
    LabelledPage(
        f"<nav><a href=/>Home</a></nav><article><h1>Dams</h1><p>{LONG} below.</p><p>So what.",
        ("Dams", f"{LONG} below.", "So what."),
    ),
    LabelledPage(
        f"<body class=has-sidebar><form><nav><a href=/>Home</a></nav><div class=no-sidebar><article class=comments-open>"
        f"<h1>Weirs</h1><p>{LONG} again.</p><p>Good.</p><div class=comments><p>{LONG}, sure.</p></div></article></div>"
        f"<div class=site-footer><p>{LONG} since.</p></div></form>",
        ("Weirs", f"{LONG} again.", "Good."),
    ),
    LabelledPage(
        f"<form><nav><a href=/>Home</a></nav><p>{LONG} up.</p><p>{LONG} down.</p><footer>&copy; Mill Post</footer></form>",
        (f"{LONG} up.", f"{LONG} down."),
    ),
    LabelledPage(
        f"<nav><a href=/>Home</a></nav><article><h1>Locks</h1><p>{LONG} then.</p><p><a href=/t>The full table of locks</a></p>"
        f"<p><a href=/m>A map of the valley</a></p><p>{LONG} now.</p></article>",
        ("Locks", f"{LONG} then.", "The full table of locks", "A map of the valley", f"{LONG} now."),
    ),
    LabelledPage("<article><p>Closed.</p></article>", ("Closed.",)),
    LabelledPage("<nav><a href=/>Home</a></nav><article><p>All dry now.</p></article>", ("All dry now.",)),
)


def train(spark: SparkSession):
    """The decision tree's splits, fitted on the blocks of the labelled pages."""
    rows = [
        (Vectors.dense(x), float(block.text in page.main))
        for page in LABELLED
        for blocks in [text_blocks(page.html)]
        for block, x in zip(blocks, features(blocks), strict=True)
    ]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    return rules(DecisionTreeClassifier(maxDepth=5, seed=3).fit(table))


def main_text(html: str | None, tree) -> str:
    """The blocks of a page that the tree takes for article text."""
    blocks = text_blocks(html)
    chosen = [b.text for b, x in zip(blocks, features(blocks), strict=True) if predict(tree, x) == 1.0]
    return "\n\n".join(chosen)


def extracted(spark: SparkSession, html: str | Column = "html") -> Column:
    """Column of main texts for a column of pages."""
    tree = train(spark)

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` plus ``text``, their main text, which replaces a column of that name."""
    return bound_batches(pages).withColumn("text", extracted(pages.sparkSession, F.col(html)))
