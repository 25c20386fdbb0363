"""Generate labelled synthetic pages by embedding known articles in random HTML layouts.

Each page is built around its article, so the labels do not depend on the markup. Class names and ids may be
descriptive, unfamiliar, meaningless or missing, and some are misleading: wrappers, articles and sections
occasionally get boilerplate names. A model trained on these pages has to weigh names against structure and text.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from linernotes.llm.dom import BOILERPLATE_WORDS

_BOILERPLATE_NAMES = sorted(BOILERPLATE_WORDS)


class SyntheticPageBuilder:
    """Build one page from ``words``, exposing its ``html`` and the article's text ``blocks`` in document order."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self.blocks: list[str] = []
        self._is_semantic, self._is_telling = self._chance(0.6), self._chance(0.7)
        self.html = self._page()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(
        self, build_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            build_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, build_fragment: Callable[[], str]) -> str:
        return build_fragment() if self._chance(probability) else ""

    def _text(self, max_words: int, is_content: bool = False) -> str:
        start = self._random.randrange(len(self._words))
        words = [
            self._words[(start + i) % len(self._words)]
            for i in range(self._random.randint(1, max_words))
        ]
        if is_content:
            self.blocks.append(" ".join(words))
        html_words = list(map(escape, words))
        if max_words > 20 and self._chance(0.3):
            html_words[0] = f"<a href=/>{html_words[0]}</a>"
        return " ".join(html_words)

    def _plain_name(self) -> str:
        return f"x{self._random.randrange(1000)}"

    def _plain_class(self, probability: float) -> str:
        return f" class={self._plain_name()}" if self._chance(probability) else ""

    def _misleading(self) -> str:
        """Return random attributes for an article wrapper or content element, sometimes with a boilerplate name."""
        keyword = self._random.choice(_BOILERPLATE_NAMES)
        neutral_name = self._plain_name()
        attributes = [
            "",
            f" class={neutral_name}",
            f" id={neutral_name}",
            f" class='{neutral_name} x-{keyword}'",
            f" class={keyword}-{neutral_name}",
        ]
        return self._random.choices(attributes, [8, 8, 2, 3, 0.5])[0]

    def _wrapped(self, inner_html: str, *tags: str) -> str:
        """Wrap part or all of the article in an element, occasionally nested in extra divs."""
        tag = self._random.choice(tags) if self._is_semantic else "div"
        wrapped = f"<{tag}{self._misleading()}>{inner_html}</{tag}>"
        return self._wrapped(wrapped, "div") if self._chance(0.15) else wrapped

    def _furniture(self, inner_html: str, *tags: str) -> str:
        """Wrap boilerplate in its own element."""
        if tags and self._is_semantic and self._chance(0.8):
            tag = self._random.choice(tags)
            return f"<{tag}{self._plain_class(0.3)}>{inner_html}</{tag}>"
        keyword = self._random.choice(_BOILERPLATE_NAMES)
        neutral_name = self._plain_name()
        name = self._random.choice(
            [
                keyword,
                keyword,
                f"{keyword}-{neutral_name}",
                f"{neutral_name}-{keyword}",
                f"'{neutral_name} {keyword}'",
            ]
        )
        attribute = self._random.choice(["class", "class", "id"])
        tag = self._random.choice(["div"] * 4 + ["section"])
        return f"<{tag} {attribute}={name if self._is_telling else neutral_name}>{inner_html}</{tag}>"

    def _links(self) -> str:
        if self._chance(0.7):
            return f"<ul>{self._some(lambda: f'<li><a href=/>{self._text(4)}</a>', 2, 7)}</ul>"
        return (
            f"<div>{self._some(lambda: f'<a href=/>{self._text(3)}</a> ', 2, 7)}</div>"
        )

    def _note(self) -> str:
        max_words = self._random.choice([10, 10, 30, 90])
        return (
            self._text(max_words)
            if self._chance(0.5)
            else self._some(lambda: f"<p>{self._text(max_words)}</p>", 1, 2)
        )

    def _heading(self, probability: float) -> str:
        return self._maybe(probability, lambda: f"<h3>{self._text(4)}</h3>")

    def _teasers(self) -> str:
        tag = "article" if self._is_semantic else "div"
        class_attr = self._plain_class(0.6)

        def build_teaser() -> str:
            title = self._random.choice(
                [f"<h3><a href=/>{self._text(8)}</a></h3>", self._heading(0.6)]
            )
            return f"<{tag}{class_attr}>{title}<p>{self._text(25)}</p></{tag}>"

        return self._some(build_teaser, 1, self._random.choice([1, 3]))

    def _thread(self, min_comments: int) -> str:
        tag, class_attr = self._random.choice(
            ["article", "div", "li"]
        ), self._plain_class(0.7)
        if self._is_telling and self._chance(0.4):
            class_attr = f" class={self._random.choice(_BOILERPLATE_NAMES)}"

        def build_comment() -> str:
            byline = self._maybe(0.4, lambda: f"<div>{self._text(3)}</div>")
            return f"<{tag}{class_attr}>{byline}{self._some(lambda: f'<p>{self._text(90)}</p>', 1, 2)}</{tag}>"

        return self._some(build_comment, min_comments, 4)

    def _comments(self) -> str:
        thread = (
            self._thread(1)
            if self._chance(0.6)
            else self._some(lambda: f"<p>{self._text(90)}</p>", 1, 4)
        )
        form = self._maybe(0.2, lambda: f"<form><p>{self._text(8)}</p></form>")
        return self._furniture(self._heading(0.4) + thread + form)

    def _sidebar(self) -> str:
        widgets = self._some(
            lambda: self._random.choice([self._links, self._note, self._teasers])()
            + " ",
            1,
            2,
        )
        return self._furniture(self._heading(0.4) + widgets, "aside")

    def _insert(self) -> str:
        if self._is_telling and self._chance(0.15):
            return f"<p class={self._random.choice(_BOILERPLATE_NAMES)}>{self._text(30)}</p>"
        tags = ("aside", "form") if self._chance(0.3) else ()
        return (
            self._links() if self._chance(0.2) else self._furniture(self._note(), *tags)
        )

    def _passage(self) -> str:
        """Generate body paragraphs interleaved with other content blocks and boilerplate."""
        max_words = self._random.choice([3, 20, 60, 60, 120, 120])
        use_divs = self._chance(0.08)
        open_tag, close_tag = (
            (f"<div{self._plain_class(0.7)}>", "</div>")
            if use_divs
            else ("<p>", "</p>")
        )
        if self._chance(0.05):
            return f"{self._text(max_words, True)}<hr>"

        def build_extra_block() -> str:
            template = self._random.choice(
                [
                    "<h2>{}</h2>",
                    f"<h2 id={self._random.choice(_BOILERPLATE_NAMES)}>{{}}</h2>",
                    "<p><a href=/>{}</a></p>",
                    "<ul><li>{}<li>{}</ul>",
                    "<blockquote><p>{}</p></blockquote>",
                    "<figure><img><figcaption>{}</figcaption></figure>",
                    f"<table>{('<tr>' + '<td>{}' * self._random.randint(1, 3)) * self._random.randint(2, 4)}</table>",
                    "<div class=x><pre>{}</pre></div>",
                    "<div class=y><table><tr><td>{}<td>{}</table></div>",
                    "<div>{}</div>",
                    "<div><p>{}</p></div>",
                ]
            )
            max_block_words = self._random.choice([4, 15, 50])
            return template.format(
                *(
                    self._text(max_block_words, True)
                    for _ in range(template.count("{}"))
                )
            )

        def build_paragraph() -> str:
            paragraph = f"{open_tag}{self._text(max_words, True)}{close_tag}"
            return (
                paragraph
                + self._maybe(0.15, build_extra_block)
                + self._maybe(0.1, self._insert)
            )

        return self._some(build_paragraph, 1 + use_divs, self._random.choice([2, 2, 6]))

    def _sections(self) -> str:
        tag, class_attr = self._random.choice(
            [("section", ""), ("div", f" class={self._plain_name()}")]
        )
        has_ids = self._chance(0.6)
        has_headings = self._chance(0.85)

        def build_section() -> str:
            section_id = (
                self._random.choice(_BOILERPLATE_NAMES)
                if self._chance(0.4)
                else self._plain_name()
            )
            heading = f"<h2>{self._text(4, True)}</h2>" if has_headings else ""
            return f"<{tag}{class_attr}{f' id={section_id}' * has_ids}>{heading}{self._passage()}</{tag}>"

        def build_comment_section() -> str:
            section_id = self._random.choice(_BOILERPLATE_NAMES)
            return f"<{tag}{class_attr} id={section_id}>{self._heading(0.8)}{self._thread(2)}</{tag}>"

        return (
            self._maybe(0.6, self._passage)
            + self._some(build_section, 2, 4)
            + self._maybe(0.15, build_comment_section)
        )

    def _story(self) -> str:
        title_tag = self._random.choices(["h1", "h2", ""], [13, 5, 2])[0]
        title = (
            f"<{title_tag}>{self._text(10, True)}</{title_tag}>" if title_tag else ""
        )
        if title and self._chance(0.25):
            title = self._wrapped(title, "header")
        leading_boilerplate = self._maybe(0.15, self._insert)
        body = self._sections() if self._chance(0.25) else self._passage()
        if self._chance(0.3):
            body = self._wrapped(body, *["div"] * 5, "article", "section")
        trailing_boilerplate = self._maybe(
            0.15, lambda: self._furniture(self._note(), "footer")
        ) + self._maybe(0.15, self._comments)
        return title + leading_boilerplate + body + trailing_boilerplate

    def _masthead(self) -> str:
        templates = [
            "<h1><a href=/>{}</a></h1>",
            "<h1>{}</h1>",
            "<h1>{}</h1>",
            "<div>{}</div>",
        ]
        site_name = self._random.choice(templates).format(self._text(3))
        inner_html = (
            site_name
            + self._maybe(0.5, lambda: self._text(10))
            + self._maybe(0.4, self._links)
        )
        return (
            f"<div id=header>{inner_html}</div>"
            if self._chance(0.15)
            else self._furniture(inner_html, "header")
        )

    def _page(self) -> str:
        def build_notice() -> str:
            return self._furniture(self._note())

        if self._chance(0.02):
            return self._some(lambda: self._furniture(self._links(), "nav"), 1, 2)
        if self._chance(0.12):
            title = self._maybe(0.3, lambda: f"<h1>{self._text(8, True)}</h1>")
            article = title + (
                self._passage()
                if self._chance(0.6)
                else self._text(self._random.choice([2, 30]), True)
            )
            return (
                self._wrapped(self._wrapped(article, "div"), "article", "main")
                if self._chance(0.3)
                else article
            )
        if self._is_telling and self._chance(0.12):
            main_html = ""
        elif self._chance(0.05):
            main_html = self._some(
                lambda: f"<article><h2>{self._text(8, True)}</h2>{self._passage()}</article>",
                2,
                3,
            )
        else:
            main_html = self._wrapped(
                self._story(), *["article"] * 6, "main", "div", "div"
            )
        main_html += self._maybe(0.3, self._comments)
        if self._chance(0.45):
            main_html = self._wrapped(main_html, "main")
        columns = [
            main_html,
            self._maybe(0.4, self._sidebar),
            self._maybe(0.15 * bool(self.blocks), self._teasers),
        ]
        self._random.shuffle(columns)
        header = self._maybe(0.5, self._masthead) + self._maybe(
            0.7, lambda: self._furniture(self._links(), "nav")
        )
        footer = self._maybe(
            0.8,
            lambda: self._furniture(
                self._note() + self._maybe(0.3, self._links), "footer"
            ),
        )
        if self.blocks and not self._is_semantic and self._chance(0.2):
            return f"<table><tr><td>{header}{self._text(8)}<tr><td>{'<td>'.join(columns)}<tr><td>{self._text(8)}</table>"
        main_html = (
            self._wrapped("".join(columns), "div")
            if self._chance(0.4)
            else "".join(columns)
        )
        page = (
            header
            + self._maybe(0.4, build_notice)
            + main_html
            + footer
            + self._maybe(0.2, build_notice)
        )
        tag = self._random.choices(["body", "div", "form"], [14, 5, 1])[0]
        return f"<{tag}{self._misleading()}>{page}</{tag}>"
