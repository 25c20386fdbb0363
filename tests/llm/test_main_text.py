"""Tests for main text extraction on synthetic pages, using hand-written layouts held out from training."""

import subprocess
import sys
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from linernotes.llm import main_text, tree_model
from linernotes.llm.crf import Forest
from linernotes.llm.dom import Page
from linernotes.llm.fitting import sigmoid
from linernotes.llm.main_text import (
    PRIOR,
    PageBatch,
    extract_main_text,
    fit_page_model,
    generate_synthetic_pages,
)
from linernotes.llm.typesetting import SyntheticPageBuilder
from tests.llm.samples import prose, with_clashing_columns
from tests.support.rows import assert_same_rows

PAGE_SCHEMA = "page_id long, html string"
LAYOUTS = {
    "plain": "<nav>{links}</nav><div class=ad>{short}</div><article>{h1}{body}</article><footer>{short}</footer>",
    "rich": (
        "<head><title>{short}</title><script>var a='</p>'</script>"
        "</head><body class='nav-open'><header><h1><a href=/>Site"
        "</a></h1>{short}</header><div class='layout has-sidebar'><main><article><header>{h1}</header><div class=share>"
        "{short}</div>{body}<div class='adSlot'>{long}</div>{links}<footer>{short}</footer>"
        "</article><section id=comments>"
        "<article><p>{long}</p></article><article><p>{long}</p>"
        "<p>{long}</p></article><form><p>{short}<textarea>x</textarea>"
        "</form></section></main><aside><p>{long}</aside></div><div class='cookie-notice'><p>{long}</p></div>"
    ),
    "named divs": (
        "<div id=header>{short}</div><div id=menu>{links}</div>"
        "<div id=wrap><div class=post>{h1}<div class=entry>{body}</div>"
        "</div><div class=comment-list><p>{long}<p>{long}<p>{long}</div>"
        "<div id=sidebar>{long}</div></div><div id=footer>{long}</div>"
    ),
    "nameless divs": (
        "<div class=x1>{links}</div><div class=x2>{short}</div>"
        "<div class=x3><div class=x4>{h1}{body}</div><div class=x5>"
        "<div class=x6><p>{long}</div><div class=x6><p>{short}</div></div></div><div class=x7>{short}</div>"
    ),
    "table": "<table><tr><td colspan=2>{short}<tr><td>{links}<td>{h1}{body}<tr><td colspan=2>{short}</table>",
    "wrapped in a form": (
        "<form id=page><div class=nav>{links}</div><div>{h1}{body}</div><div class=foot>{short}</div></form>"
    ),
    "an article named like furniture": (
        "<header><h1>Site</h1><nav>{links}</nav></header>"
        "<article class='post category-social'>{h2}{body}</article><footer>{short}</footer>"
    ),
    "sections named like furniture": "<nav>{links}</nav><article>{h1}{sections}</article><footer>{short}</footer>",
    "the only article is a teaser": (
        "<nav>{links}</nav><main><div>{h1}{body}</div></main>"
        "<div><article><h3><a href=/next>Next</a></h3><p>{short}</p></article></div><footer>{short}</footer>"
    ),
    "foreign names": (
        "<nav>{links}</nav><article>{h1}{body}<div class=werbung>{short}</div>"
        "<div id=kommentare><h3>Kommentare</h3><p>{long}</p></div></article><footer>{short}</footer>"
    ),
}


def page(layout, seed):
    """Return the HTML of a page with the given layout and its expected main text."""
    blocks = [
        prose(6, seed),
        *(
            " ".join(prose(n_words, f"{seed} {n_words}").split())
            for n_words in (60, 2, 25, 90)[: 1 + seed % 4]
        ),
    ]
    section_names = "related-work", "side-effects", "discussion"
    sections = {
        name: " ".join(prose(40, f"{seed} {name}").split()) for name in section_names
    }
    html = LAYOUTS[layout].format(
        h2=f"<h2>{blocks[0]}</h2>",
        sections=f"<p>{blocks[1]}</p>"
        + "".join(
            f"<section id={name}><h2>{name}</h2><p>{text}</p></section>"
            for name, text in sections.items()
        ),
        h1=f"<h1>{blocks[0]}</h1>",
        body="".join(
            f"<p>{block.replace(' ', ' <a href=/x>', 1).replace('o', '</a>o', 9)}</a>"
            for block in blocks[1:]
        ),
        links=f"<ul>{''.join(f'<li><a href=/{word}>{word}</a>' for word in prose(6, 'links').split())}</ul>",
        short=prose(8, f"short {seed}"),
        long=prose(70, f"long {seed}"),
    )
    if "{sections}" in LAYOUTS[layout]:
        blocks[2:] = [block for section in sections.items() for block in section]
    return html, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages_df = spark.createDataFrame(
        [(i, page("plain", i)[0]) for i in range(100, 400)] + [(None, None)],
        PAGE_SCHEMA,
    )
    return fit_page_model(generate_synthetic_pages(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_held_out_layouts(spark, model, layout):
    pages = [(page_id, *page(layout, page_id)) for page_id in range(12)]
    extracted_df = extract_main_text(
        spark.createDataFrame([row[:2] for row in pages], PAGE_SCHEMA), model
    )
    assert_same_rows(
        extracted_df.select("page_id", "text", "n_chars"),
        [(page_id, text, len(text)) for page_id, _, text in pages],
    )


def test_accuracy_on_random_layouts_beats_prior_and_requires_stay_potential(model):
    synthetic_pages = [
        SyntheticPageBuilder(prose(3000, "held out").split(), seed)
        for seed in range(400)
    ]
    batch = PageBatch([page.html.encode() for page in synthetic_pages if page.blocks])

    def exact_match_rate(weights):
        texts = batch.joined(batch.content(weights) > 0.5)
        return np.mean(
            np.array(texts)
            == ["\n\n".join(page.blocks) for page in synthetic_pages if page.blocks]
        )

    assert exact_match_rate(model) >= 0.75 > 0.6 > exact_match_rate(PRIOR)
    assert exact_match_rate(model._replace(stays=np.zeros(len(model.stays)))) == 0


def test_marginals_match_brute_force():
    parent = np.array([-1, 0, 1, 1, 0, 4, 5])
    depth = np.array([0, 1, 2, 2, 1, 2, 3])
    stay_scores, pass_scores, open_scores = np.random.default_rng(7).normal(
        size=(3, len(parent))
    )
    weights = {}
    for labels in product([False, True], repeat=len(parent)):
        has_content_parent = [
            parent_idx >= 0 and labels[parent_idx] for parent_idx in parent
        ]
        content_roots = [
            node
            for node, is_content in enumerate(labels)
            if is_content and not has_content_parent[node]
        ]
        weight = np.prod(
            sigmoid(np.where(labels, stay_scores, -stay_scores))[has_content_parent]
        ) * (len(content_roots) < 2)
        for node in content_roots:
            weight *= np.exp(open_scores[node])
            while (node := parent[node]) >= 0:
                weight *= np.exp(pass_scores[node])
        weights[labels] = weight
    location_marginals = tree_model.compute_location_marginals(
        forest := Forest(parent, depth), pass_scores, open_scores
    )
    assert location_marginals.log_normaliser == pytest.approx(
        np.log(sum(weights.values()))
    )
    expected = np.average(list(weights), axis=0, weights=list(weights.values()))
    assert tree_model.compute_content_marginals(
        forest, location_marginals.opened, stay_scores
    ) == pytest.approx(expected)


def test_training_sample_is_bounded_by_bytes_and_accepts_oversized_pages(
    spark, monkeypatch
):
    large_pages_df = spark.createDataFrame(
        [(f"<p>{i} " + "word " * 60_000, "") for i in range(5)], ["html", "main_text"]
    )
    monkeypatch.setattr(main_text, "train", lambda sources, _: len(sources))
    assert [
        fit_page_model(large_pages_df, max_bytes=limit)
        for limit in (1, 700_000, 1 << 24)
    ] == [1, 3, 5]
    assert generate_synthetic_pages(large_pages_df, count=10).count() == 10


def test_model_learns_to_exclude_headlines_from_labelled_pages(spark):
    without_headline = [
        (html, text.partition("\n\n")[2])
        for html, text in (page("plain", seed) for seed in range(1500))
    ]
    model = fit_page_model(
        spark.createDataFrame(without_headline[10:], "html string, main_text string"),
        max_pages=1500,
    )
    extracted_df = extract_main_text(
        spark.createDataFrame(without_headline[:10], "html string, wanted string"),
        model,
    )
    assert extracted_df.filter("text != wanted").isEmpty()


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, "<nav><a href=/>Only a menu</a></nav>", ""),
        (3, "Bare  text &amp; nothing\nelse", "Bare text & nothing else"),
        (3, "Bare  text &amp; nothing\nelse", "Bare text & nothing else"),
        (
            4,
            "<article><h1>A&nbsp;b</h2><p><b>c<br>d<p>e<!-- f -->g<span hidden>h</span> &#x1F642;<p",
            "A b\n\nc d\n\neg 🙂",
        ),
        (
            7,
            f"<article><h2>Twin</h2><p>{prose(17, 7)}</article>" * 2,
            "\n\n".join(["Twin", prose(17, 7)] * 2),
        ),
        (5, "<article>" + "<div>" * 3000 + "deep", "deep"),
        (6, "<article>" + "<p>again" * 30_000, "\n\n".join(["again"] * 30_000)),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:2] for case in cases], PAGE_SCHEMA),
        "text",
        "n_chars",
    )
    extracted_df = extract_main_text(pages_df, model).select(
        "page_id", "text", "n_chars", "found"
    )
    assert_same_rows(
        extracted_df,
        [(page_id, text, len(text), "theirs") for page_id, _, text in cases],
    )


HTML_FRAGMENTS = (
    "< > / <! <![ ]> <!-- --> <? = ' x &# <p> </p> <h1> </h2> <a> <li> <td> <nav> <article> <script> <svg> <br/>"
).split()


@given(
    st.lists(
        st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5000])).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_html_produces_finite_scores(pages):
    batch = PageBatch([html.encode() for html in pages])
    assert np.isfinite(batch.content(PRIOR)).all()


def test_parses_unmatched_end_tags_in_linear_time():
    start_time = time.process_time()
    assert list(Page("<b></i></div>" * 50_000 + "end").texts.values()) == ["end"]
    assert time.process_time() - start_time < 10


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['linernotes'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([PageBatch, SyntheticPageBuilder]),
        check=True,
    )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert fit_page_model(generate_synthetic_pages(empty_df)) == PRIOR
    assert extract_main_text(empty_df).collect() == []
