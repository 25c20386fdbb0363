"""Parse an HTML page and extract its elements. This is the only per-row Python code in the load.

A *reader* defines what to extract from an element: its ``TEXT``, an ``attribute``, the ``first`` or
``each`` descendant that matches a selector, or several ``fields`` at once. Readers return raw
strings only; casting, cleaning and validation are done with Spark expressions.

Parsing follows browser behavior: names are case-insensitive, ``p`` and ``li`` end tags are optional,
stray end tags are ignored, and nothing is matched inside comments, scripts or styles.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5
from sys import intern
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Element categories from the HTML standard. Scripts and styles are single tokens here, so they are treated as void.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param script source style track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_LIST_TAGS = frozenset("menu ol ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FOREIGN_TAGS = ("svg", "math")
_OPTIONAL_END_TAGS = frozenset("body dd dt head html li p td th tr".split())
_CONTAINER_TAGS = _BLOCK_TAGS - _OPTIONAL_END_TAGS

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""(<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?i:script)(?=[\s/>]).*?(?:</(?i:script)(?=[\s/>])[^>]*+>?|\Z)
      | (?i:style)(?=[\s/>]).*?(?:</(?i:style)(?=[\s/>])[^>]*+>?|\Z)
      | /?[A-Za-z]{_TAG_REST}>?
      | [!?/][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+){_TAG_REST}>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/<>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))", re.ASCII)
_TAG_CACHE_SIZE = 20_000
_MAX_CACHED_TAG_LENGTH = 1000
_SKIP, _END, _START, _START_BLOCK = range(4)


def _parse_attributes(tag: str) -> dict[str, str]:
    """Parse a start tag's attributes without decoding entities. For duplicate names, keep the first value."""
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in _ATTRIBUTE.findall(tag)[:0:-1]
    }


def _decode_attribute(value: str) -> str:
    """Decode HTML entities, preserving query parameters such as ``&copy=1`` or ``&region``."""
    return _ATTRIBUTE_ENTITY.sub(
        lambda m: unescape(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0], value
    )


class _TagCache(dict):
    """Cache of token -> (token type, name, matched selectors, attributes), since tags repeat across a site."""

    def __init__(self, wanted: frozenset[str]):
        self.wanted = wanted

    def __missing__(
        self, token: str
    ) -> tuple[int, str, tuple[str, ...], dict[str, str]]:
        if not (tag := _TAG.match(token)):
            return _SKIP, "", (), {}
        name = intern(tag[2].lower())
        if tag[1]:
            parsed_tag = _SKIP if name in ("body", "html") else _END, name, (), {}
        else:
            attributes = _parse_attributes(tag[0])
            selectors = ["*", name, f"{name}#{attributes.get('id', '')}"]
            for class_name in unescape(attributes.get("class", "")).split():
                selectors += f".{class_name}", f"{name}.{class_name}"
            token_type = _START_BLOCK if name in _BLOCK_TAGS else _START
            parsed_tag = (
                token_type,
                name,
                tuple(self.wanted.intersection(selectors)),
                attributes,
            )
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        if len(token) <= _MAX_CACHED_TAG_LENGTH:
            self[token] = parsed_tag
        return parsed_tag


class Page:
    """A page parsed into alternating text and tokens. An element is the index of its start tag in ``parts``.

    ``ends`` holds each element's exclusive end index, and element -1 represents the whole page. ``matches`` lists
    each selector's elements in document order, followed by a ``len(parts)`` sentinel that keeps lookups in bounds.
    """

    def __init__(self, html: str, tag_cache: _TagCache):
        self.tags = tag_cache
        self.parts = parts = _TOKEN.split(html)
        self.ends = ends = [len(parts)] * (len(parts) + 1)
        self.matches = matches = {selector: [] for selector in tag_cache.wanted}
        self.stray_end_tags = self.unclosed_elements = 0
        # Stack entries are (name, start, depth of the nearest block). Indexing depths by name avoids stack scans.
        self._open = stack = [("", -1, 0)]
        self._depths = depths = defaultdict(list)
        for index in range(1, len(parts), 2):
            token_type, name, selectors, _ = tag_cache[parts[index]]
            if token_type == _END:
                if stack[-1][0] == name:
                    depths[name].pop()
                    ends[stack.pop()[1]] = index + 1
                elif not self._close(name, index, index + 1):
                    self.stray_end_tags += 1
            elif token_type != _SKIP:
                if token_type == _START_BLOCK and stack[-1][0] not in _CONTAINER_TAGS:
                    for implied_end_tag in ("p", "li") if name == "li" else ("p",):
                        self._close(implied_end_tag, index, index)
                elif name == "a" and depths["a"]:
                    was_open = self._close("a", index, index)
                    self.unclosed_elements += was_open
                for selector in selectors:
                    matches[selector].append(index)
                if (
                    name in _VOID_TAGS
                    or parts[index][-2] == "/"
                    and any(name == root or depths[root] for root in _FOREIGN_TAGS)
                ):
                    ends[index] = index + 1
                else:
                    depths[name].append(len(stack))
                    stack.append(
                        (
                            name,
                            index,
                            len(stack) if token_type == _START_BLOCK else stack[-1][2],
                        )
                    )
        for positions in matches.values():
            positions.append(len(parts))
        self.is_cut_off = any(
            name not in _OPTIONAL_END_TAGS for name, _, _ in stack[1:]
        )

    def _innermost(self, names: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the names, or 0 if there is none."""
        return max(
            [depths[-1] for name in names if (depths := self._depths[name])], default=0
        )

    def _close(self, name: str, index: int, end: int) -> bool:
        """Close the innermost ``name`` element and its open descendants. Return False if none is in scope."""
        stack = self._open
        depth = self._innermost(_HEADING_TAGS if name in _HEADING_TAGS else (name,))
        scope_depth = (
            self._innermost(_LIST_TAGS)
            if name == "li"
            else 0 if name in _BLOCK_TAGS and name != "p" else stack[-1][2]
        )
        if not depth or depth < scope_depth:
            return False
        while len(stack) > depth:
            closed_name, start, _ = stack.pop()
            self._depths[closed_name].pop()
            self.ends[start] = end if len(stack) == depth else index
            self.unclosed_elements += (
                closed_name != name and closed_name not in _OPTIONAL_END_TAGS
            )
        return True


class Reader(NamedTuple):
    """A function that extracts a value from an element, the value's Spark type, and the selectors it uses."""

    read: Callable[[Page, int], Any]
    type: DataType
    selectors: frozenset[str] = frozenset()


def _text(page: Page, element: int) -> str:
    text_nodes = page.parts[element + 1 : page.ends[element] : 2]
    text = "".join(text_nodes)
    return ("".join(map(unescape, text_nodes)) if "&" in text else text).strip()


TEXT = Reader(_text, StringType())
SOURCE = Reader(
    lambda page, element: "".join(page.parts[element : page.ends[element]]),
    StringType(),
)
TAG = Reader(lambda page, element: page.tags[page.parts[element]][1], StringType())
STRAY_END_TAGS = Reader(lambda page, _: page.stray_end_tags, IntegerType())
UNCLOSED_ELEMENTS = Reader(lambda page, _: page.unclosed_elements, IntegerType())
IS_TRUNCATED = Reader(lambda page, _: page.is_cut_off, BooleanType())


def attribute(name: str) -> Reader:
    """Build a reader that returns an attribute's decoded value, or null if the attribute is missing."""

    def read(page: Page, element: int) -> str | None:
        value = page.tags[page.parts[element]][3].get(name)
        return _decode_attribute(value) if value and "&" in value else value

    return Reader(read, StringType())


def has(selector: str) -> Reader:
    """Build a reader that checks whether any descendant matches ``selector``."""

    def read(page: Page, element: int) -> bool:
        positions = page.matches[selector]
        return positions[bisect_right(positions, element)] < page.ends[element]

    return Reader(read, BooleanType(), frozenset({selector}))


def first(selector: str, inner: Reader) -> Reader:
    """Build a reader that applies ``inner`` to the first matching descendant, or returns null if there is none."""
    read_inner = inner.read

    def read(page: Page, element: int) -> Any:
        positions = page.matches[selector]
        first_match = positions[bisect_right(positions, element)]
        return (
            read_inner(page, first_match) if first_match < page.ends[element] else None
        )

    return Reader(read, inner.type, inner.selectors | {selector})


def each(selector: str, inner: Reader, before: str | None = None) -> Reader:
    """Build a reader that applies ``inner`` to each matching descendant in order, up to the first ``before`` match."""
    read_inner = inner.read

    def read(page: Page, element: int) -> list[Any]:
        positions, end = page.matches[selector], page.ends[element]
        if before:
            stop_positions = page.matches[before]
            end = min(end, stop_positions[bisect_right(stop_positions, element)])
        return [
            read_inner(page, match)
            for match in positions[
                bisect_right(positions, element) : bisect_left(positions, end)
            ]
        ]

    return Reader(
        read, ArrayType(inner.type), inner.selectors | {selector, before or selector}
    )


def source_or_page(selector: str, required_selector: str) -> Reader:
    """Build a reader that returns the HTML of the first match, or the whole page if either selector has no match."""

    def read(page: Page, _: int) -> str:
        start = page.matches[selector][0]
        is_found = max(start, page.matches[required_selector][0]) < len(page.parts)
        return "".join(page.parts[start : page.ends[start]] if is_found else page.parts)

    return Reader(read, StringType(), frozenset({selector, required_selector}))


def fields(**readers: Reader) -> Reader:
    """Build a reader that applies several readers to the same element and returns a struct."""
    read_functions = [reader.read for reader in readers.values()]
    return Reader(
        lambda page, element: tuple([read(page, element) for read in read_functions]),
        StructType(
            [StructField(name, reader.type) for name, reader in readers.items()]
        ),
        frozenset().union(*(reader.selectors for reader in readers.values())),
    )


def page_reader(reader: Reader) -> Callable[[str | None], Any]:
    """Return a function that applies ``reader`` to a whole page. Null HTML is treated as an empty page."""
    tag_cache = _TagCache(reader.selectors)
    return lambda html: reader.read(Page(html or "", tag_cache), -1)
