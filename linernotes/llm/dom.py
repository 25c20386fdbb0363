"""Parse HTML into a simplified DOM tree of block elements, with runs of visible text as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup legend main menu nav "
    "section summary table tbody td tfoot th thead tr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names, and words in class, id and role attributes, that typically indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

TEXT, IS_PROSE, HEADING, HEADLINE, EXHIBIT, CELL, ARTICLE, MAIN, SECTION, HEADER = (
    1 << bit for bit in range(10)
)
FURNITURE_TAG, FURNITURE_NAME, LEADING_FURNITURE_NAME, HAS_CLASS, HAS_ID = (
    1 << bit for bit in range(10, 15)
)
_TAG_FLAGS = {
    **dict.fromkeys(PROSE_TAGS, IS_PROSE),
    **dict.fromkeys(HEADING_TAGS, IS_PROSE | HEADING),
    **dict.fromkeys(("blockquote", "figure", "pre"), IS_PROSE | EXHIBIT),
    **dict.fromkeys(BOILERPLATE_TAGS, FURNITURE_TAG),
    **{
        "h1": IS_PROSE | HEADING | HEADLINE,
        "table": EXHIBIT,
        "tr": CELL,
        "td": CELL,
        "th": CELL,
    },
    **{"article": ARTICLE, "main": MAIN, "section": SECTION, "header": HEADER},
}


class Node(NamedTuple):
    """A block element or text node. ``look`` is an id shared by a page's elements with the same tag and class."""

    parent: int
    depth: int
    marks: int
    look: int = 0
    characters: int = 0
    link_characters: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    """An open element and the state its children inherit. ``block`` is the stack index of the nearest block."""

    tag: str
    block: int
    node: int
    hidden: bool
    linked: bool


def _attribute_flags(attributes: dict[str, str | None]) -> int:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    is_article = (
        attributes.get("role") == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    return (
        FURNITURE_NAME * (not BOILERPLATE_WORDS.isdisjoint(words))
        | LEADING_FURNITURE_NAME * (not BOILERPLATE_WORDS.isdisjoint(words[:1]))
        | HAS_CLASS * bool(attributes.get("class") or attributes.get("role"))
        | HAS_ID * bool(attributes.get("id"))
        | HEADER * ("header" in words)
        | ARTICLE * is_article
        | MAIN * (attributes.get("role") == "main")
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = _HIDDEN_STYLE.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


class Page(HTMLParser):
    """A parsed page: ``nodes`` in document order, root first, and the ``texts`` of its leaves keyed by node index.

    Missing end tags are inferred and unmatched ones are ignored. Parsing is linear in the length of the page.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes, self.texts = [Node(-1, 0, 0)], {}
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._positions: dict[str, list[int]] = defaultdict(list)
        self._looks: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_characters = self._links = 0
        self.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD", html))
        # Any input still buffered is either trailing text or a truncated tag. Flush it only if it is text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_text()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The standard library raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1].node
            self.texts[len(self.nodes)] = text
            link_characters = min(self._link_characters, len(text))
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    TEXT,
                    0,
                    len(text),
                    link_characters,
                    self._links,
                )
            )
        self._pieces, self._link_characters, self._links = [], 0, 0

    def _close_from(self, position: int) -> None:
        if self._pieces and self._stack[-1].node != self._stack[position - 1].node:
            self._end_text()
        while len(self._stack) > position:
            self._positions[self._stack.pop().tag].pop()

    def _nearest_block(self) -> _OpenElement:
        return self._stack[self._stack[-1].block]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_text()
            return
        if tag in BLOCK_TAGS and self._stack[-1].hidden == self._nearest_block().hidden:
            while (
                (open_tag := self._nearest_block().tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(self._stack[-1].block)
        attributes, (_, block, node, hidden, in_link) = dict(attrs), self._stack[-1]
        hidden = (
            hidden
            or tag in INVISIBLE_TAGS
            or bool(attrs)
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            block = len(self._stack)
            if not hidden:
                if self._pieces:
                    self._end_text()
                flags = _TAG_FLAGS.get(tag, 0) | (
                    _attribute_flags(attributes) if attrs else 0
                )
                tag_class_id = self._looks.setdefault(
                    (tag, attributes.get("class")), len(self._looks) + 1
                )
                self.nodes.append(
                    Node(node, self.nodes[node].depth + 1, flags, tag_class_id)
                )
                node = len(self.nodes) - 1
        self._links += tag == "a"
        self._positions[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block, node, hidden, in_link or tag == "a" and "href" in attributes
            )
        )

    def handle_endtag(self, tag: str) -> None:
        block = self._stack[-1].block
        if tag in HEADING_TAGS and self._stack[block].tag in HEADING_TAGS:
            self._close_from(block)
        elif positions := self._positions.get(tag):
            # A misnested inline end tag must not close the enclosing block.
            if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS or positions[-1] > block:
                self._close_from(positions[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._stack[-1].linked:
                self._link_characters += len(data.strip())
