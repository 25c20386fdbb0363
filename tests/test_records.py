"""Test parsing, classification and validation against hand-written expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from linernotes.operators import audits, normalize, records
from linernotes.operators.extract import ArticleLayout, extract_articles
from linernotes.schemas import REVIEW_PAGES, WEB_PAGES
from linernotes.site_profile import SiteProfile
from tests.support.odd_rows import EDGE_CASE_PAGES
from tests.support.pages import release, review_page
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples

SCRAPE_TS = datetime(2024, 1, 1, 12)


def fetches(spark, pages):
    return create_dataframe(
        spark, REVIEW_PAGES, [(name, SCRAPE_TS, html) for name, html in pages.items()]
    )


@pytest.fixture(scope="module")
def parsed(spark):
    return {
        row.url: row
        for row in records.parse_pages(
            fetches(spark, {**EDGE_CASE_PAGES, "null": None})
        ).collect()
    }


def test_parses_standard_review(parsed):
    assert to_tuples(
        [[parsed["plain"][name] for name in records.RECORD_COLUMNS[1:]]]
    ) == [
        (
            datetime(2015, 3, 4, 5),
            "It's very good.\n\nThe end.",
            False,
            True,
            (("Olm", "/artists/7-olm/"),),
            ("Ana Reed",),
            ("Rock",),
            (("First Light", (2015,), 8.4, ("Olm Tapes",), False, False),),
        )
    ]


@pytest.mark.parametrize(
    ("page", "rules"),
    [
        ("null", "content"),
        ("teaser", ""),
        ("empty-strings", ""),
        ("sound-but-incomplete", ""),
        ("picture-without-section", "body"),
        ("not-a-picture", "body"),
        ("one-id-twice", "artist_key"),
        ("bare-link", "artists"),
        ("empty-widget", "tombstones"),
        ("too-early", "pub_date score release_years"),
        ("zoned", "pub_date score release_years"),
        (
            "nothing-right",
            "artists authors pub_date abstract body title score release_years labels",
        ),
    ],
)
def test_reports_failed_validation_rules(parsed, page, rules):
    assert parsed[page].broken_rules == rules.split()
    assert parsed[page].is_sound is (not rules)


@pytest.mark.parametrize(
    ("page", "reason"),
    [
        ("sunday", "sunday"),
        ("monday", "old_release"),
        ("twins", "multi_album"),
        ("early-reissue", "reissue_badge"),
        ("award-day", "no_year"),
        ("teaser", "current"),
    ],
)
def test_assigns_classification_reason(parsed, page, reason):
    assert parsed[page].reason == reason


@pytest.mark.parametrize(
    ("page", "body"),
    [
        ("picture", "(picture)"),
        ("empty-paragraphs", "\n\n"),
        ("unclosed", 'one\n\ntwo &c 🎸\n\n"3"'),
    ],
)
def test_extracts_body_text(parsed, page, body):
    assert parsed[page].body == body


def test_badges_are_null_before_first_award_date(spark):
    pages = {
        name: EDGE_CASE_PAGES[name]
        for name in ("before-award", "award-day", "early-reissue")
    }
    tombstones_df = normalize.tombstones_table(
        records.parse_reviews(fetches(spark, pages))
    )
    assert_same_rows(
        tombstones_df.select(
            "review_tombstone_id", "best_new_music", "best_new_reissue"
        ),
        [
            ("before-award-0", None, None),
            ("award-day-0", True, None),
            ("early-reissue-0", False, None),
        ],
    )


def test_invalid_utf8_is_replaced(spark):
    corrupt_df = fetches(spark, {"x": review_page()}).withColumn(
        "html", expr("replace(html, 'end', string(X'FF'))")
    )
    assert records.parse_reviews(corrupt_df).first().body.endswith("The \ufffd.")


def test_site_profile_overrides_parser_defaults(spark):
    profile = SiteProfile.from_json(
        """{"sunday_preamble": "A short", "selectors": {"score": "span.rating"},
            "picture_reviews": [{"title": "First Light", "artist": "Olm", "body": "it's a drawing"}]}"""
    )
    page = review_page(date="2021-12-12").replace('"score"', '"rating"')
    record = records.parse_reviews(fetches(spark, {"x": page}), profile).first()
    assert (record.is_sunday_review, record.body, record.tombstones[0].score) == (
        True,
        "it's a drawing",
        8.4,
    )


def test_site_profile_rejects_unknown_settings():
    with pytest.raises(ValueError, match="artist_id_style"):
        SiteProfile(artist_id_style="guess")
    with pytest.raises(TypeError):
        SiteProfile.from_json('{"selectors": {"scoer": "b"}}')


def test_extract_articles_uses_configured_selectors(spark):
    html = '<nav><a href="/no"></a></nav><p id=top><a href="/yes"></a></p><main><li>‘a’<li>b<br><li>c</main>'
    layout = ArticleLayout(
        link_container="p#top", body_container="main", paragraph="li", body_end="br"
    )
    articles_df = extract_articles(
        create_dataframe(spark, WEB_PAGES, [(1, None, html)]), ["page_id"], layout
    )
    assert_same_rows(articles_df, [(1, ["/yes"], 2, "'a'\n\nb")])


def test_unparseable_values_are_grouped_by_pattern(spark):
    pages = {
        "a": review_page(
            [release(score="8.1d"), release(score="7.0d", years="TBA")], date="2015"
        ),
        "b": review_page([release(score="9.9d", years=None)]),
        "c": review_page([release(score="11")]),
    }
    assert_same_rows(
        audits.find_unparseable_values(fetches(spark, pages)),
        [
            ("score", "9.9d", 2, "a", "7.0d"),
            ("release_years", "TBA", 1, "a", "TBA"),
            ("pub_date", "9999", 1, "a", "2015"),
        ],
    )


def test_malformed_html_is_repaired_and_reported(spark):
    # These markup errors are synthetic.
    page = review_page()
    pages = {
        "intact": page,
        "misnested": page.replace("<em>very</em>", "<em><b>very</em></b>"),
        "stray": page.replace("</h1>", "</span></h1></section>"),
        "cut-in-body": page[: page.index(" end.")],
        "cut-early": page[: page.index("<time")],
    }
    recovered_df = audits.recover_broken_pages(fetches(spark, pages))
    assert_same_rows(
        recovered_df.select(
            "review_url",
            "stray_end_tags",
            "unclosed_elements",
            "is_cut_off",
            "is_sound",
            "body",
        ),
        [
            ("misnested", 1, 1, False, True, "It's very good.\n\nThe end."),
            ("stray", 2, 0, False, True, "It's very good.\n\nThe end."),
            ("cut-in-body", 0, 0, True, True, "It's very good.\n\nThe"),
            ("cut-early", 0, 0, True, False, None),
        ],
    )
