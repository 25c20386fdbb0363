"""Unit tests for the HTML parser. All malformed markup here is synthetic."""

import time
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linernotes.functions import markup
from linernotes.functions.markup import (
    SOURCE,
    TAG,
    TEXT,
    attribute,
    each,
    fields,
    first,
    has,
    page_reader,
)
from tests.support.plain_html import Document


def read(reader, html):
    return page_reader(reader)(html)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<p>b", ["a", "b"]),
        ("<P>a</P><p></p>", ["a", ""]),
        ("<p><b>a<br><p>b</b>c</p>", ["a", "bc"]),
        ("<div><p>a</div>b", ["a"]),
        ("<p>a<div>ad</div>b</p>", ["a"]),
        ("<b><p>a</b>b</p>", ["ab"]),
        ("<p>a</span></div>b</p>", ["ab"]),
        ("<p>a<!-- </p><p> -->b<!-->c", ["abc"]),
        ('<p>a<script>x("</p><p>")</SCRIPT >b<style>p{}</style>', ["ab"]),
        ("<p>1 < 2 <3 &lt;p&gt; &amp;amp;</p>", ["1 < 2 <3 <p> &amp;"]),
        ("<p>&am<b>p;</b></p>", ["&amp;"]),
        ("<p>\x1c&nbsp;a \n b\u3000</p>", ["a \n b"]),
        ('<p>a<a title="x > y">b</a></p>', ["ab"]),
        ('<p>a<a href="cut > off', ["a"]),
        ("<p>a<!-- cut <p>off", ["a"]),
        (None, []),
    ],
)
def test_extracts_paragraph_text(html, texts):
    assert read(each("p", TEXT), html) == texts


def test_script_is_parsed_as_empty_element():
    html = '<script class="ad">write("<b class=x>")</script><i>'
    elements = read(
        each("*", fields(tag=TAG, classes=attribute("class"), text=TEXT)), html
    )
    assert elements == [("script", "ad", ""), ("i", None, "")]


def test_list_item_is_closed_by_next_sibling_item():
    html = "<ul><li>a<ul><li>b<li><i>c</ul>d<li>e</ul>f"
    assert read(each("li", TEXT), html) == ["abcd", "b", "c", "e"]


@pytest.mark.parametrize(
    ("tag", "matches"),
    [
        ('<span class="score">', True),
        ("<SPAN CLASS=score>", True),
        ("<span id=x class = 'big\tscore score'>", True),
        ('<span class="score" class="other">', True),
        ('<span class="score-box">', False),
        ('<span class="Score">', False),
        ('<span data-class="score">', False),
        ("<span title='class=\"score\"'>", False),
        ('<div class="score">', False),
    ],
)
def test_class_selector_matches_whole_class_name(tag, matches):
    assert read(each("span.score", TAG), tag) == ["span"] * matches


def test_attribute_decoding_preserves_query_parameters():
    html = '<a href=" /a?x=1&amp;y=&#50;&copy=3&region=4"></a><a href></a><a></a><a href=/b/>'
    assert read(each("a", attribute("href")), html) == [
        " /a?x=1&y=2&copy=3&region=4",
        "",
        None,
        "/b/",
    ]


def test_nested_selectors_are_scoped_to_parent_element():
    reader = first(
        "div#c",
        fields(
            inner=first("p", TEXT), rule=has("hr"), all=each("p", TEXT, before="hr")
        ),
    )
    assert read(reader, "<p>0<hr><div id=c><div><p>1</div><p>2</div><hr><p>3") == (
        "1",
        False,
        ["1", "2"],
    )
    assert read(reader, "<div id=c><p>1<div><hr/></div><p>2</div>") == (
        "1",
        True,
        ["1"],
    )
    assert read(reader, "<div id=C>") is None


@pytest.mark.parametrize(
    "content",
    [
        "<DIV id=c><div>&amp;</div><!-- </div> --></Div >",
        "<div id=c><div></div></body>x",
    ],
)
def test_source_extraction_is_verbatim_and_idempotent(content):
    extract_source = page_reader(first("div#c", SOURCE))
    assert (
        extract_source(f"<body><div></div>{content}")
        == content
        == extract_source(content)
    )


@pytest.mark.parametrize(
    ("html", "repairs"),
    [
        ("<html><body><ul><li>a<li><p>b</ul><br></body></html>", (0, 0, False)),
        ("<b><i>x</b></i>", (1, 1, False)),
        ("<div><p>x", (0, 0, True)),
        ("<div><svg><path/><g><circle r='1'/></g></svg><svg/></div>", (0, 0, False)),
        ("<h1>x</h2><a>y<a>z</a>", (0, 2, False)),
    ],
)
def test_counts_markup_repairs(html, repairs):
    assert (
        read(
            fields(
                a=markup.STRAY_END_TAGS,
                b=markup.UNCLOSED_ELEMENTS,
                c=markup.IS_TRUNCATED,
            ),
            html,
        )
        == repairs
    )


def test_mismatched_end_tag_closes_heading_and_new_link_closes_open_link():
    assert read(each("h1", TEXT), "<h1>Title</h2><span>8.1</span>") == ["Title"]
    assert read(each("a", TEXT), "<a>Ana<a>Ben</a>") == ["Ana", "Ben"]


def test_parses_megabyte_of_stray_end_tags_within_time_limit():
    start_time = time.process_time()
    assert read(markup.STRAY_END_TAGS, "<b></i>" * 150_000) == 150_000
    assert time.process_time() - start_time < 5


def test_parses_large_deeply_nested_page_without_truncation():
    html = "<div>" * 20_000 + "".join(f'<p><a href="/{n}">{n}' for n in range(30_000))
    assert read(each("p", TEXT), html) == [str(n) for n in range(30_000)]


HTML_TEXTS = st.text(st.characters(exclude_categories=["Cs", "Cc"]), max_size=8).map(
    escape
)
HTML_TREES = st.recursive(
    HTML_TEXTS,
    lambda children: st.builds(
        lambda tag, css_class, inner: f'<{tag} class="{css_class}">{"".join(inner)}</{tag}>',
        st.sampled_from(["div", "span", "ul"]),
        st.sampled_from(["x", "y", "x y", "xy"]),
        st.lists(children, max_size=4),
    ),
)


@given(HTML_TREES)
def test_matches_stdlib_parser_on_well_formed_markup(html):
    expected = [
        (node.text, html[node.start : node.end])
        for node in Document(html).root.each(None, "x")
    ]
    assert read(each(".x", fields(text=TEXT, source=SOURCE)), html) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "li",
                "div",
                "a ",
                "=",
                '"',
                "<!--",
                "-->",
                "script",
                "&",
                "é",
            ]
        )
    )
)
def test_handles_arbitrary_malformed_markup(tokens):
    html = "".join(tokens)
    assert all(
        source in html
        for _, _, source in read(
            each("*", fields(a=TEXT, b=attribute("p"), c=SOURCE)), html
        )
    )
