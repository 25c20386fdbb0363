"""A slow, simple reference parser for review pages, built on html.parser and used to verify the Spark jobs."""

import re
from collections import namedtuple
from datetime import datetime
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "meta"}
PARAGRAPH_CLOSING_TAGS = {
    "article",
    "aside",
    "blockquote",
    "div",
    "footer",
    "h1",
    "h2",
    "hr",
    "li",
    "nav",
    "p",
    "ul",
}
ARTIST_LINK = re.compile("/artists/(.*/)?")
SUNDAY_PREAMBLE = "Each Sunday, the magazine takes an in-depth look"
PLACEHOLDER_BODIES = {
    ("Mute Parade", "Vorlish"): "(video)",
    ("Fog Supper", "Quenbix"): "(picture)",
}

Release = namedtuple(
    "Release", "title years score labels best_new_music best_new_reissue"
)
Record = namedtuple(
    "Record",
    "pub_date body is_sunday is_standard artists authors genres releases reason",
)


class Node:
    def __init__(self, tag, attributes, start):
        self.tag = tag
        self.attributes = attributes
        self.start = start
        self.end = None
        self.children = []
        self.classes = set((attributes.get("class") or "").split())

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def each(self, tag, css_class=None):
        return [
            n
            for n in self.descendants()
            if tag in (n.tag, None) and (css_class is None or css_class in n.classes)
        ]

    def first(self, tag, css_class=None):
        return next(iter(self.each(tag, css_class)), None)

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    @property
    def text(self):
        return self.raw_text().strip()

    def links(self, css_class=None):
        return [
            a.attributes["href"] or ""
            for a in self.each("a", css_class)
            if "href" in a.attributes
        ]

    def paragraphs(self):
        nodes = [node for node in self.descendants() if node.tag in ("p", "hr")]
        end = next((i for i, node in enumerate(nodes) if node.tag == "hr"), len(nodes))
        return [
            node.text.translate(str.maketrans("\xa0‘’“”", " ''\"\""))
            for node in nodes[:end]
        ]


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html or ""
        self.line_starts = [0, *(match.end() for match in re.finditer("\n", self.html))]
        self.root = Node("", {}, 0)
        self.open = [self.root]
        self.feed(self.html)
        self.close()
        self.content = next(
            (
                n
                for n in self.root.each("div")
                if n.attributes.get("id") == "site-content"
            ),
            None,
        )
        self.is_complete = bool(self.content and self.root.first(None, "review-body"))
        self.cut = self.content and self.html[self.content.start : self.content.end]

    def position(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if tag == "li" and [node.tag for node in self.open if node.tag in ("li", "ul")][
            -1:
        ] == ["li"]:
            self.handle_endtag("li")
        node = Node(tag, dict(reversed(attrs)), self.position())
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while (node := self.open.pop()).tag != tag:
                pass
            node.end = self.html.index(">", self.position()) + 1

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def distinct(values):
    return list(dict.fromkeys(values))


def artist_id(name, link):
    return (
        re.sub("^[/artis]*|/*$", "", link)
        if link
        else "-".join(["various", *name.lower().split(" ")])
    )


def _extract_texts(parent, list_class, *item_selector):
    list_node = parent.first("ul", list_class)
    return list_node and distinct(node.text for node in list_node.each(*item_selector))


def _parse_release(tombstone, violations):
    title, score, years, badge = (
        (node := tombstone.first(*selector)) and node.text
        for selector in [
            ("h1", "single-album-tombstone__review-title"),
            ("span", "score"),
            ("span", "single-album-tombstone__meta-year"),
            ("p", "bnm-txt"),
        ]
    )
    labels = _extract_texts(tombstone, "labels-list", "li")
    years_text = (years or "").replace("•", "").strip()
    year_tokens = [
        (part.split() or [""])[-1] for part in years_text.split("/") if years_text
    ]
    is_violated_by_rule = {
        "title": not title,
        "score": not re.fullmatch(r"[0-9]+(\.[0-9]+)?", score or "")
        or float(score) > 10,
        "release_years": years is None
        or not all(re.fullmatch("[0-9]{1,9}", token) for token in year_tokens),
        "labels": labels is None,
    }
    violations.update(
        rule for rule, is_violated in is_violated_by_rule.items() if is_violated
    )
    if any(is_violated_by_rule.values()):
        return None
    is_reissue_badge = None if badge is None else "reissue" in badge.lower()
    return Release(
        title,
        distinct(map(int, year_tokens)) or None,
        float(score),
        labels,
        is_reissue_badge is False,
        is_reissue_badge is True,
    )


def _parse_pub_date(content):
    text = (node := content.first("time", "pub-date")) and node.attributes.get(
        "datetime"
    )
    if (
        re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?", text or "")
        and text >= "1999"
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            pass
    return None


def parse_review(content):
    """Parse a content element into (record, violated rules). The record is None if any validation rule fails."""
    if content is None:
        return None, {"content"}
    violations = set()
    artist_items = (
        (artist_list := content.first("ul", "artist-list"))
        and artist_list.each("li")
        or []
    )
    artists = distinct(
        (li.text, (a := li.first("a")) and a.attributes.get("href", ""))
        for li in artist_items
    )
    if not artists or not all(
        name and (link is None or ARTIST_LINK.fullmatch(link)) for name, link in artists
    ):
        violations.add("artists")
    elif len({artist_id(*artist) for artist in artists}) < len(artists):
        violations.add("artist_key")

    if content.first("div", "multi-tombstone-widget"):
        tombstone_list = content.first("ul", "review-tombstones")
        tombstones = (
            tombstone_list.each("div", "single-album-tombstone")
            if tombstone_list
            else []
        )
    else:
        tombstones = content.each("div", "single-album-tombstone")[:1]
    releases = [_parse_release(tombstone, violations) for tombstone in tombstones]

    body_node = (
        section := content.first("div", "review-detail__text")
    ) and section.first("div", "contents")
    heading = (
        tombstones
        and artists
        and tombstones[0].first("h1", "single-album-tombstone__review-title")
    )
    body = body_node and (
        heading
        and PLACEHOLDER_BODIES.get((heading.text, artists[0][0]))
        or "\n\n".join(body_node.paragraphs())
    )
    authors = _extract_texts(
        content, "authors-detail", "a", "authors-detail__display-name"
    )
    abstract = content.first("div", "review-detail__abstract")
    pub_date = _parse_pub_date(content)
    required_fields = {
        "authors": authors,
        "pub_date": pub_date,
        "abstract": abstract,
        "body": body,
        "tombstones": tombstones,
    }
    violations.update(rule for rule, value in required_fields.items() if not value)
    if violations:
        return None, violations

    years = releases[0].years or []
    is_sunday = pub_date.isoweekday() == 7 and abstract.text.startswith(SUNDAY_PREAMBLE)
    reasons = {
        "sunday": is_sunday,
        "multi_album": len(releases) > 1,
        "reissue_badge": releases[0].best_new_reissue,
        "no_year": not years,
        "several_years": len(years) > 1,
        "old_release": any(pub_date.year - year > 1 for year in years),
        "current": True,
    }
    reason = next(name for name, applies in reasons.items() if applies)
    genres = _extract_texts(content, "genre-list", "li") or []
    is_standard = reason in ("no_year", "current")
    return (
        Record(
            pub_date,
            body,
            is_sunday,
            is_standard,
            artists,
            authors,
            genres,
            releases,
            reason,
        ),
        violations,
    )
