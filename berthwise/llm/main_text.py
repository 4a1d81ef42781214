"""Extract the main text of web pages with two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass decides each
block by its surroundings, its length, the share of its text inside links and
its density of stop words.  Short blocks, which say too little by themselves,
stay open.  The second pass gives them the label of the nearest decided
neighbours, so a one-word paragraph stays with its article and a stray menu
item goes with its menu.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from berthwise.llm.arrow_tasks import map_batches

#: Elements whose text is never shown as text.
UNREAD_TAGS = frozenset(
    "head script style noscript template svg math iframe object select option button textarea"
    " audio video canvas map".split()
)
#: Elements that stand beside an article, unless they contain it.
SIDE_TAGS = frozenset("form nav footer aside dialog menu".split())
#: Elements that start and end a block.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5"
    " h6 header hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name elements beside the article in their class, id or role.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header login menu modal nav navbar navigation newsletter notice popup promo promoted related"
    " replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand with them in a name.  Any other word gives the name
#: another meaning: "has-sidebar" is a layout, and "elementor-widget" anything.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box button buttons container content form global icons inner item items left link links"
    " list main outer primary right secondary section site top wrap wrapper".split()
)
#: These too, but not with "header": that of an article holds its headline.
ARTICLE_WORDS = frozenset("article articles blog entry page post posts stories story".split())
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the and of to in a is that for it as was with be by on not he his but at are this have from or had an they"
    " le la les de des du un une et en est que qui dans pour pas sur par au avec ce il se ne plus"
    " der die das und ist von zu den mit nicht ein eine auf im dem sich für es auch als wie"
    " el los las y del se por con no su lo una al más como".split()
)

SHORT_CHARS = 70  # below this a block is too short to judge by its words
LONG_CHARS = 200
STOP_DENSITY = 0.2
LINK_DENSITY = 0.5

_WORDS = re.compile(r"[^\W\d_]+")
_NAME_PARTS = re.compile(r"[a-z]{2,}")


@lru_cache(maxsize=10_000)
def _is_side_name(name: str) -> bool:
    """Whether a whole class name, id or role says that an element stands beside the article."""
    parts = set(_NAME_PARTS.findall(name.lower()))
    side = parts & SIDE_WORDS
    return bool(side) and parts - side <= (PLAIN_WORDS if "header" in side else PLAIN_WORDS | ARTICLE_WORDS)


@dataclass(eq=False)
class _Side:
    """An element that stands beside the article, and the one around it."""

    outer: _Side | None
    shown: bool = False

    def all(self) -> Iterator[_Side]:
        side = self
        while side:
            yield side
            side = side.outer


@dataclass(eq=False)
class _Article:
    """An article or main element: what it lies in, and its own characters outside links."""

    side: _Side | None
    chars: int = 0


class _Place(NamedTuple):
    """What an open element says about the text in it."""

    tag: str = ""
    unread: bool = False
    side: _Side | None = None
    article: _Article | None = None
    in_list: bool = False


@dataclass
class _Block:
    place: _Place
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    words_between: int = 0
    aside: bool = False

    @property
    def in_article(self) -> bool:
        return self.place.article is not None

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    def is_link_list(self) -> bool:
        """Several links, or a list item, with hardly a word between links."""
        return (self.links > 1 or self.place.in_list) and self.words_between <= self.links


class _Blocks(HTMLParser):
    """Collects a page's text blocks with what surrounds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self._open = [_Place()]
        self._tags: Counter[str] = Counter()  # of the open elements
        self._articles: list[_Article] = []
        self._links = 0
        self._new_link = False
        self._fresh = True

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._fresh = True
            if tag == "p" or tag == "li":
                self._close(tag, "article section div ul ol td body".split())
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        _, unread, side, article, in_list = self._open[-1]
        named = tag not in ("html", "body", "main") and any(
            _is_side_name(name) for key, value in attributes if key in ("class", "id", "role") and value for name in value.split()
        )
        if tag in ("article", "main"):
            article, in_list = _Article(side), False
            if not unread and not named:
                self._articles.append(article)
        elif named or tag in SIDE_TAGS or tag == "header" and not article:
            side = _Side(side)
        if tag == "a":
            self._links += 1
            self._new_link = True
        self._tags[tag] += 1
        self._open.append(_Place(tag, unread or tag in UNREAD_TAGS, side, article, in_list or tag == "li"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in UNREAD_TAGS or tag in SIDE_TAGS:
            self._fresh = True
        self._close(tag, ())

    def _close(self, tag: str, within: list[str] | tuple[str, ...]) -> None:
        """Close the innermost open ``tag``, but none beyond an element of ``within``."""
        if not self._tags[tag]:
            return
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place].tag == tag:
                for inner in self._open[place:]:
                    self._links -= inner.tag == "a"
                    self._tags[inner.tag] -= 1
                del self._open[place:]
                return
            if self._open[place].tag in within:
                return

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip a section like ``<![if ...]>``; one of unknown kind ends at the next ">"."""
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            return self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        place = self._open[-1]
        last = self.blocks[-1].place if self.blocks else None
        if self._fresh or not last or last.side is not place.side or last.unread != place.unread:
            if not data.strip():
                return
            self.blocks.append(_Block(place))
            self._fresh = False
        block = self.blocks[-1]
        block.pieces.append(data)
        if self._links:
            block.linked += len(data)
            block.links += self._new_link
            self._new_link = False
        else:
            block.words_between += len(data.split())
            if place.article and place.article.side is place.side:
                place.article.chars += len(data)

    def close(self) -> None:
        """Ends the page: whatever contains its longest article is not beside it."""
        super().close()
        longest = max(self._articles, key=lambda article: article.chars, default=None)
        if longest and longest.side:
            for side in longest.side.all():
                side.shown = True
        for block in self.blocks:
            side = block.place.side
            block.aside = block.place.unread or side is not None and not all(outer.shown for outer in side.all())


def _decide(block: _Block, text: str) -> bool | None:
    """First pass: True for main text, False for the rest, None if too short to tell."""
    if block.aside or block.linked > LINK_DENSITY * len(text) and (not block.in_article or block.is_link_list()):
        return False
    if len(text) < SHORT_CHARS:
        return None
    if block.in_article or len(text) >= LONG_CHARS and not block.linked:
        return True
    words = _WORDS.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) >= STOP_DENSITY * max(1, len(words))


def _inherit(blocks: list[_Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided one.

    Blocks of an article look only at blocks of the article; those without a
    decided neighbour there are part of it.  Of two equally near neighbours
    the one that is main text counts.
    """
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[bool, tuple[int, bool]] = {}
        for place in order:
            block = blocks[place]
            if labels[place] is None:
                if block.in_article in last:
                    at, label = last[block.in_article]
                    nearest[place].append((abs(place - at), label))
            elif not (block.aside and block.in_article):
                last[block.in_article] = place, labels[place]
    return [
        label if label is not None else min(near, key=lambda x: (x[0], not x[1]))[1] if near else block.in_article
        for block, label, near in zip(blocks, labels, nearest)
    ]


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, an empty line between them."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    texts = [block.text for block in parser.blocks]
    kept = _inherit(parser.blocks, [_decide(*pair) for pair in zip(parser.blocks, texts)])
    return "\n\n".join(text for text, keep in zip(texts, kept) if keep and text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of (page_id, url, html).

    A null or empty page, or one without main text, gives an empty string.
    Repeated rows each get their own result.
    """

    def extract(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [main_text(html) for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))}

    return map_batches(
        pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long"
    )
