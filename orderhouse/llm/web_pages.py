"""Main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of tags from the root.  Paths
of an article's body hold long blocks with much punctuation, those of menus and
notices short ones with little.  Both ratios are multiplied, smoothed over the
paths of the same region of the page, and cut at a share of the best path's
score.  What stands between the title and the end of the body stays with it.
Elements that are or name themselves page furniture take no part, unless
they turn out to be wrapped around the article.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderhouse.sources.tables import read_table

# A path is kept from this share of the best path's score on.
THRESHOLD = 0.25
# What a path gets at least of the best score in its region.
SMOOTHING = 0.5
# How much more a block counts if the page marks it as its article.
ARTICLE_WEIGHT = 20.0

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
_HIDDEN = frozenset(
    "aside button datalist dialog embed footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REGION = frozenset(("body", "div", "section", "td"))
# An open element that the start of another one of its group closes, up to the list or table around it.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset(("ul", "ol", "dl", "table", "menu"))

# Discussions and teasers can be longer than the article, so their length does not count for them.
_THREADS = "comments?|commentlist|disqus\\w*|related|replies|respond"
_FURNITURE = (
    f"{_THREADS}|ads?|advert\\w*|adsense|banner|breadcrumbs?|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|"
    "navigation|newsletter|notices?|popup|promos?|promoted|share|sharing|sidebar|social|sponsor\\w*|subscribe|toolbar|widgets?")
# What a name of furniture may hold besides; any other word, as in has-sidebar or related-work, makes it a name of something else.
_PLACES = (
    "area|article|bar|block|bottom|box|buttons?|container|entry|footer|form|global|header|icons?|inner|items?|left|links?|list|main|"
    "message|module|page|panel|posts?|primary|right|secondary|section|site|slot|sticky|top|unit|wrap|wrapper|\\d\\w*")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")


@lru_cache(maxsize=10_000)
def _names(kind: str, names: str) -> bool:
    """Whether one of the names in a class, id or role stands for furniture of this kind."""
    whole = re.compile(rf"(?:(?:{_PLACES})[_-]+)*(?:{kind})(?:[_-]+(?:{_FURNITURE}|{_PLACES}))*", re.IGNORECASE)
    return any(whole.fullmatch(name) for name in names.split())


class Element(NamedTuple):
    """An open element; all but ``tag`` also says where the text in it belongs.

    ``path`` numbers its path of block tags.  ``covers`` are the numbers of the
    elements around it, and its own, that hide it unless they hold the article.
    ``region`` is the region around it, and ``around`` the outermost article
    element or else the innermost region or body.
    """

    tag: str
    path: int
    heading: str
    hidden: bool
    covers: tuple[int, ...]
    in_article: bool
    article: int
    region: int
    around: int
    linked: bool


class Block(NamedTuple):
    """A piece of text; ``place`` is its number in the page, the rest as in its element."""

    place: int
    path: int
    heading: str
    region: int
    around: int
    in_article: bool
    article: int
    covers: tuple[int, ...]
    text: str
    linked: int

    @property
    def size(self) -> int:
        """Characters outside links."""
        return max(0, len(self.text) - self.linked)


class Region:
    """A part of the page: the blocks from ``first`` on, up to ``last``."""

    def __init__(self, parent: int, first: int) -> None:
        self.parent, self.first, self.last = parent, first, sys.maxsize

    def holds(self, place: int) -> bool:
        return self.first <= place < self.last


class PageReader(HTMLParser):
    """Collects the visible text blocks of a page with their tag paths; region 0 is the whole page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, "", False, (), False, 0, 0, 0, False)]
        self.tags: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.elements = 0
        self.regions = [Region(0, 0)]
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            e = self.open[-1]
            self.blocks.append(Block(len(self.blocks), e.path, e.heading, e.region, e.around, e.in_article, e.article, e.covers,
                                     text, self.linked))
        self.pieces, self.linked = [], 0

    def close_until(self, depth: int) -> None:
        if any(e.tag in _BLOCK for e in self.open[depth:]):
            self.flush()
        for above, e in zip(self.open[depth - 1:], self.open[depth:]):
            self.tags[e.tag] -= 1
            if e.region != above.region:
                self.regions[e.region].last = len(self.blocks)
        del self.open[depth:]

    def close_implied(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if name == "p" or name == "head" and tag not in ("title", "script", "style", "noscript", "template"):
                self.close_until(depth)
            elif name in _SIBLINGS.get(tag, ()):
                self.close_until(depth)
            elif name in _SCOPES or name in _ARTICLE or name in _REGION:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self.close_implied(tag)
            self.flush()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _VOID:
            return
        above = self.open[-1]
        # Ids of headings are made from their words.  Only a discussion or teaser is an article that is not the page's own.
        named = ("class", "role") if tag in _HEADINGS else ("class", "role", "id")
        names = "" if tag in ("html", "body") else " ".join(v or "" for k, v in attrs if k in named)
        thread = bool(names) and _names(_THREADS, names)
        furniture = tag == "form" or thread or bool(names) and tag not in _ARTICLE and _names(_FURNITURE, names)
        hidden = (above.hidden or tag in _HIDDEN or tag == "header" and not above.in_article
                  or any(k == "hidden" for k, _ in attrs) or furniture and (tag not in _BLOCK or thread))
        self.elements += 1
        self.tags[tag] += 1
        if tag not in _BLOCK:
            self.open.append(above._replace(tag=tag, hidden=hidden, linked=above.linked or tag == "a"))
            return
        region, around = above.region, above.around
        if tag in _REGION and tag != "body":
            region = len(self.regions)
            self.regions.append(Region(above.region, len(self.blocks)))
        if not above.in_article and (tag in _REGION or tag in _ARTICLE):
            around = self.elements
        self.open.append(Element(
            tag, self.paths.setdefault((above.path, tag), len(self.paths) + 1), tag if tag in _HEADINGS else "", hidden,
            (*above.covers, self.elements) if furniture else above.covers, above.in_article or tag in _ARTICLE,
            above.article or (self.elements if tag == "article" else 0), region, around, above.linked))

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_until(depth)
                return
            if tag not in _BLOCK and self.open[depth].tag in _BLOCK:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(data)
            if self.open[-1].linked:
                self.linked += len(data)


def read_blocks(html: str) -> tuple[list[Block], list[Region]]:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks, reader.regions


def _without_teasers(blocks: list[Block], regions: list[Region]) -> list[Block]:
    """Leave out articles much shorter than the page's longest, with the regions that hold nothing but them and their headings."""
    sizes = Counter()
    for b in blocks:
        if b.article:
            sizes[b.article] += b.size
    teasers = {article for article, size in sizes.items() if size < THRESHOLD * max(sizes.values())}
    main = [b.place for b in blocks if b.article and b.article not in teasers]
    dropped: dict[int, Region] = {}
    for b in blocks:
        if b.article in teasers and b.article not in dropped:
            r = b.region
            while r and bisect_left(main, regions[r].first) == bisect_left(main, regions[r].last):
                dropped[b.article], r = regions[r], regions[r].parent
    return [b for b in blocks if b.article not in teasers and not any(r.holds(b.place) for r in dropped.values())]


def _without_furniture(blocks: list[Block]) -> list[Block]:
    """Blocks whose covers all hold the page's only marked article, or several blocks with most of its text."""
    sizes, counts = Counter(), Counter()
    for b in blocks:
        for cover in b.covers:
            sizes[cover] += b.size
            counts[cover] += 1
    whole = sum(b.size for b in blocks)
    opened = {cover for cover, size in sizes.items() if 2 * size > whole and counts[cover] > 1}
    marked = [b for b in blocks if b.in_article]
    if len({b.around for b in marked}) == 1:
        opened.update(cover for b in marked for cover in b.covers if cover < b.around)  # numbers grow inwards
    return [b for b in blocks if opened.issuperset(b.covers)]


def _with_surroundings(blocks: list[Block], regions: list[Region], body: list[int]) -> list[int]:
    """Add to the places of an unmarked article's body its title and the short blocks that belong to it.

    The title is the last first-level heading before a body without one, or
    else the nearest heading.  Blocks between the title and the body's end stay
    unless they are mostly links; after it, sentences in the element that holds
    both.
    """
    if not body or any(blocks[i].in_article for i in body):
        return body
    start, end = body[0], body[-1]
    if not any(blocks[i].heading == "h1" for i in body):
        above = [i for i in range(start) if blocks[i].heading]
        first_level = [i for i in above if blocks[i].heading == "h1"]
        if first_level or above and not blocks[start].heading:
            start = (first_level or above)[-1]
    taken = {start, *body}
    shared = blocks[start].region
    while shared and not all(regions[shared].holds(blocks[i].place) for i in (start, end)):
        shared = regions[shared].parent
    if regions[shared].parent and not any(blocks[i].heading for i in taken):  # no title: all that is next to the body
        shared = regions[shared].parent
        start = next(i for i, b in enumerate(blocks) if regions[shared].holds(b.place))
    for i in range(start, len(blocks)):
        b = blocks[i]
        if 2 * b.size > len(b.text) and (i < end or shared and regions[shared].holds(b.place) and b.text[-1] in ".!?…。！？"):
            taken.add(i)
    return sorted(taken)


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, one on each line."""
    blocks, regions = read_blocks(html or "")
    blocks = _without_teasers(_without_furniture(blocks), regions)
    sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for b in blocks:
        total = sums[b.path]
        total[0] += 1
        total[1] += b.size * (ARTICLE_WEIGHT if b.in_article else 1.0)
        total[2] += len(_PUNCTUATION.findall(b.text))
    fused = {path: (length / n) * (1 + marks / n) for path, (n, length, marks) in sums.items()}
    best: dict[int, float] = defaultdict(float)
    for b in blocks:
        best[b.around] = max(best[b.around], fused[b.path])
    least = THRESHOLD * max(fused.values(), default=0.0)
    body = [i for i, b in enumerate(blocks) if max(fused[b.path], SMOOTHING * best[b.around]) >= least]
    return "\n".join(blocks[i].text for i in _with_surroundings(blocks, regions, body))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url``, the main ``text`` and its length ``n_chars`` for each row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break.  A null or empty page, or one
    with nothing but furniture, has an empty text; repeated pages each get
    their row.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page of ``folder``."""
    return extract_text(read_table(spark, folder, "pages"))
