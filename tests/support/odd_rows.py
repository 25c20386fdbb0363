"""Edge-case rows to append to the input tables. All are synthetic, and some are deliberately corrupt."""

from datetime import datetime, timedelta

from linernotes import schemas
from tests.support.pages import (
    artist_credit,
    listing_page,
    release,
    review_page,
    wrap_in_page,
)
from tests.support.rows import read_rows, write_rows

# This local time falls in the DST gap in New York, the time zone of the test session.
DST_TRANSITION_TS = datetime(2024, 3, 10, 2, 30, 0, 123456)
SUNDAY_ABSTRACT = "Each Sunday, the magazine takes an in-depth look at a record."

EDGE_CASE_PAGES = {
    "plain": wrap_in_page(review_page()),
    "sunday": review_page(date="2021-12-12", abstract=f"\n {SUNDAY_ABSTRACT}"),
    "monday": review_page(date="2021-12-13 23:59", abstract=SUNDAY_ABSTRACT),
    "skipped-hour": review_page(date="2015-03-08T02:30:00.1234567"),
    "before-award": review_page(
        [release(badge="", years="2003")], date="2003-01-14T23:59:59"
    ),
    "award-day": review_page(
        [release(badge="Best New Album", years="")], date="2003-01-15"
    ),
    "early-reissue": review_page(
        [release(badge="BEST NEW REISSUE", years="2008")], date="2008-05-05"
    ),
    "twins": review_page(
        [
            release(),
            release(),
            release(labels=(), years="1971 / March\u20033 2011/1971"),
        ]
    ),
    "teaser": review_page(
        [release(), release(title="Teaser", score="x")], widget=False
    ),
    "picture": review_page(
        [release(title="Fog Supper")], [artist_credit("Quenbix")], body=""
    ),
    "picture-without-section": review_page(
        [release(title="Fog Supper")], [artist_credit("Quenbix")], body=None
    ),
    "not-a-picture": review_page(
        [release(title="Mute Parade")],
        [artist_credit("Olm"), artist_credit("Vorlish")],
        body="",
    ),
    "empty-strings": review_page(
        [release(labels=("", " ", "a, b"))], authors=("",), genres=("", "Rock", "rock")
    ),
    "empty-paragraphs": review_page(body="<p></p><p>\x1c </p>"),
    "unclosed": review_page(
        body="<p><b>one<br><P CLASS=x>two &amp;c &#x1F3B8;<div>ad</div><p>“3”<div><hr></div><p>4"
    ),
    "empty-id": review_page(
        artists=[
            artist_credit("Tst", "/artists/tst/"),
            artist_credit("Star Trail", "/artists/star-trail/"),
        ]
    ),
    "merged-id": review_page(
        artists=[
            artist_credit("Art", "/artists/art/"),
            artist_credit("OLM"),
            artist_credit("OLM"),
        ]
    ),
    "linked-various": review_page(
        artists=[artist_credit("OLM", "/artists/various-olm/")]
    ),
    "one-id-twice": review_page(
        artists=[
            artist_credit("Olm", "/artists/7-olm/"),
            artist_credit("The Olm", "/artists/7-olm/"),
        ]
    ),
    "bare-link": review_page(artists=["<a>Olm</a>"]),
    "nothing-right": review_page(
        [release(None, "NaN", "2011/", None)],
        None,
        None,
        None,
        "2015-02-30",
        None,
        "<hr>",
    ),
    "too-early": review_page(
        [release(score="10.1", years="1234567890")], date="1998-12-31T23:59:59"
    ),
    "zoned": review_page(
        [release(score="8.1d", years="٢٠١١")], date="2015-03-04T05:00:00Z"
    ),
    "empty-widget": review_page([], widget=True),
    "never-closed": review_page().removesuffix("</div>") + "<footer>end",
    "loaded-elsewhere": '<i class="review-body"></i>'
    + review_page().replace("review-body", "other"),
    "sound-but-incomplete": review_page().replace("review-body", "other"),
}


def _url(name):
    return f"/reviews/albums/odd-{name}/"


def _raw_rows():
    day = timedelta(days=1)
    fetches = [
        (_url(name), DST_TRANSITION_TS, html) for name, html in EDGE_CASE_PAGES.items()
    ]
    score_history = ["7", "7.0", "8", None, "8", "7", "7"]
    fetches += [
        (_url("edited"), DST_TRANSITION_TS + n * day, review_page([release(score=s)]))
        for n, s in enumerate(score_history)
    ]
    fetches += [
        (
            _url("twins"),
            DST_TRANSITION_TS - 2 * day,
            review_page([release(), release(score="1")]),
        ),
        (_url("twins"), DST_TRANSITION_TS - day, review_page()),
        (
            _url("plain").rstrip("/"),
            DST_TRANSITION_TS,
            review_page(body="<p>Another spelling.</p>"),
        ),
        (_url("failed-last"), DST_TRANSITION_TS, review_page()),
        (_url("failed-last"), DST_TRANSITION_TS + timedelta(minutes=30), None),
        (_url("on-deadline"), DST_TRANSITION_TS + 7 * day, "x"),
        (
            _url("past-deadline"),
            DST_TRANSITION_TS + 7 * day + timedelta(microseconds=1),
            "x",
        ),
        (
            "/reviews/albums/odd '%_\n🎸/",
            DST_TRANSITION_TS + timedelta(minutes=60, microseconds=1),
            review_page(),
        ),
    ]
    urls = sorted({url for url, _, _ in fetches})
    return {
        "review_pages": fetches + fetches[:3],
        "page_manifests": [
            (DST_TRANSITION_TS, 0, [None, *urls, urls[0]]),
            (DST_TRANSITION_TS, 5000, [None]),
            (DST_TRANSITION_TS, 4000, [""]),
            (DST_TRANSITION_TS - day, 4001, ["/superseded/"]),
            (DST_TRANSITION_TS, 4001, None),
        ],
        "listing_pages": [
            (2, datetime(2024, 12, 1), listing_page([*urls, "/a?b=1&amp;c=2", ""])),
            (2, datetime(2024, 12, 2), listing_page([], is_last=True)),
            (0, DST_TRANSITION_TS, listing_page(["/zero/"], is_last=True)),
            (9000, DST_TRANSITION_TS, listing_page(["/past-the-end/"])),
        ],
        "pages": [
            (-1, None, None),
            (
                -2,
                "x",
                "<nav><a>no link</a></nav><article></article><article><p>x</article>",
            ),
        ],
    }


def _stored_rows():
    pub_date = datetime(2015, 3, 8, 2, 30)
    artist_ids = [f"odd-{number:03d}" for number in range(150)]
    return {
        "reviews": [
            ("/all-null/", None, None, None),
            (
                "/wrongly-standard/",
                True,
                pub_date,
                "Ha ha ha, said Ha Ha.\n\n\nThe\u00a0END 🎸 winter WINTER",
            ),
            ("/same-moment/", True, pub_date, "x\n\n\n\ny"),
            ("/later/", True, pub_date + timedelta(hours=22), "..."),
            ("/alone/", True, datetime(2031, 1, 5), ""),
            (_url("plain"), False, pub_date, "Stored before."),
        ],
        "artists": [
            ("", "Ha Ha", "/artists/tst/"),
            ("odd-namesake", "HA-HA!", "/artists/odd-namesake/"),
            ("odd-signs", "!!!", "/artists/odd-signs/"),
            ("odd-nameless", None, "/artists/odd-nameless/"),
            *((artist, artist, f"/artists/{artist}/") for artist in artist_ids),
        ],
        "tombstones": [
            ("/all-null/-0", "/all-null/", 0, None, None, None, None),
            ("/wrongly-standard/-10", "/wrongly-standard/", 10, "", 10.0, True, None),
            (
                "/wrongly-standard/-2",
                "/wrongly-standard/",
                2,
                "Echo (Live)",
                None,
                None,
                None,
            ),
            (
                "/wrongly-standard/-3",
                "/wrongly-standard/",
                2,
                "[Untitled]",
                11.5,
                False,
                True,
            ),
            ("/same-moment/-0", "/same-moment/", 0, "ECHO", 7.25, False, False),
            ("/later/-0", "/later/", 0, " echo [Deluxe]", 0.0, False, False),
            ("/alone/-0", "/alone/", 0, "Alone", 5.0, False, False),
            (_url("plain") + "-7", _url("plain"), 7, "Old", 1.0, False, False),
        ],
        "artist_review_map": [
            ("/all-null/", "odd-nameless"),
            ("/wrongly-standard/", ""),
            ("/wrongly-standard/", "odd-unknown"),
            ("/same-moment/", ""),
            ("/later/", ""),
            (_url("sunday"), "7-olm"),
            (_url("monday"), "odd-signs"),
            *(("/crowd-1/", artist) for artist in artist_ids[:80]),
            *(("/crowd-2/", artist) for artist in artist_ids[70:145]),
            *(
                ("/quartet/", artist)
                for artist in (
                    artist_ids[0],
                    artist_ids[1],
                    artist_ids[144],
                    artist_ids[149],
                )
            ),
        ],
        "author_review_map": [
            ("/all-null/", None),
            ("/alone/", "Odd One"),
            ("/later/", ""),
            ("/later/", "Odd One"),
        ],
        "genre_review_map": [
            ("/wrongly-standard/", ""),
            ("/wrongly-standard/", None),
            ("/later/", None),
        ],
        "tombstone_label_map": [
            ("/wrongly-standard/-10", "A"),
            ("/wrongly-standard/-2", "Z"),
            ("/wrongly-standard/-2", "A"),
            ("/same-moment/-0", "a"),
            ("/later/-0", "Z"),
            ("/later/-0", "B"),
            (_url("twins") + "-1", "Olm Tapes"),
            (_url("plain") + "-x", "Not of that review"),
        ],
        "tombstone_release_year_map": [
            ("/wrongly-standard/-2", None),
            ("/wrongly-standard/-3", 2015),
            ("/wrongly-standard/-3", 999),
            ("/later/-0", -(2**31)),
            (_url("plain") + "-0", 1900),
        ],
        "spot_checks": [
            ("/all-null/", 2, ["", None, "x"]),
            ("/same-moment/", 3, ["x%y", "X", "X", "x\n"]),
            ("/wrongly-standard/", 3, None),
            ("/WRONGLY-STANDARD/", None, ["Ha"]),
        ],
    }


def write_with_edge_case_rows(input_dir, output_dir):
    edge_case_rows = {**_raw_rows(), **_stored_rows()}
    raw_tables = (
        schemas.LISTING_PAGES,
        schemas.PAGE_MANIFESTS,
        schemas.REVIEW_PAGES,
        schemas.SPOT_CHECKS,
        schemas.WEB_PAGES,
    )
    for table in (*raw_tables, *schemas.WAREHOUSE_TABLES):
        write_rows(
            f"{output_dir}/{table.name}.parquet",
            table,
            read_rows(input_dir, table) + edge_case_rows[table.name],
        )
    return str(output_dir)
