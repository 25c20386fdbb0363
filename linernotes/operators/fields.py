"""Where each field of a review is on the page, and how its raw strings become a typed value.

``review_layout`` is all that the HTML scan knows about reviews. The ``extract_*`` functions are
native expressions over the struct that it yields. None of them fails: what cannot be read is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    exists,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    when,
)

from linernotes.functions.markup import (
    TEXT,
    Reader,
    attribute,
    each,
    fields,
    first,
    has,
)
from linernotes.functions.text import (
    WHITE_SPACE,
    join_paragraphs,
    ordered_distinct,
    strip_text,
)
from linernotes.functions.times import parse_iso_time
from linernotes.site_profile import Selectors

PLAIN_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
TRAILING_NUMBER_PATTERN = rf"(?:\A|{WHITE_SPACE})([0-9]{{1,9}}){WHITE_SPACE}*+\z"
YEAR_SEPARATOR = "•"


def build_review_reader(selectors: Selectors) -> Reader:
    """The raw strings of a review. A missing element gives null; an empty one, empty text."""
    entries = each("li", TEXT)
    tombstone = fields(
        title=first(selectors.title, TEXT),
        years=first(selectors.release_years, TEXT),
        score=first(selectors.score, TEXT),
        labels=first(selectors.label_list, entries),
        badge=first(selectors.badge, TEXT),
    )
    credit = fields(text=TEXT, url=first("a", attribute("href")), is_linked=has("a"))
    review = fields(
        credits=first(selectors.artist_list, each("li", credit)),
        authors=first(selectors.author_list, each(selectors.author, TEXT)),
        genres=first(selectors.genre_list, entries),
        pub_date=first(selectors.pub_date, attribute("datetime")),
        abstract=first(selectors.abstract, TEXT),
        paragraphs=first(
            selectors.body_section, first(selectors.body, each("p", TEXT, before="hr"))
        ),
        is_multi_album=has(selectors.multi_album_widget),
        listed_tombstones=first(
            selectors.tombstone_list, each(selectors.tombstone, tombstone)
        ),
        first_tombstone=first(selectors.tombstone, tombstone),
    )
    return first(selectors.content, review)


def extract_artists(raw: Column) -> Column:
    """The distinct pairs of name and link in the first artist list."""
    return ordered_distinct(
        arrays_zip(raw.credits.text.alias("name"), raw.credits.url.alias("url"))
    )


def has_empty_artist_link(raw: Column) -> Column:
    """Whether an artist has a link that leads nowhere, which is not the same as having no link."""
    return exists(raw.credits, lambda credit: credit.is_linked & credit.url.isNull())


def extract_authors(raw: Column) -> Column:
    """The distinct authors, or null without their list."""
    return ordered_distinct(raw.authors)


def extract_genres(raw: Column) -> Column:
    """The distinct genres. A page without their list has none."""
    return coalesce(ordered_distinct(raw.genres), array())


def extract_pub_date(raw: Column) -> Column:
    """The zoneless time of publication."""
    return parse_iso_time(raw.pub_date)


def extract_body(raw: Column) -> Column:
    """The cleaned paragraphs before the first rule, after which a page has only shop links and the like."""
    return join_paragraphs(raw.paragraphs)


def has_body_text(raw: Column) -> Column:
    """Whether the body is not empty, or null without its section. This spares building a body just to check it."""
    paragraphs = raw.paragraphs
    return (array_size(paragraphs) > 1) | exists(
        paragraphs, lambda paragraph: paragraph != ""
    )


def extract_score(text: Column) -> Column:
    """A plain decimal number. A bare cast would also accept ``8.1d`` and ``NaN``."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def extract_release_years(text: Column) -> Column:
    """The distinct years in text such as ``• 1971 / March 3 2011``, or null if it is blank.

    Missing text, or a piece that does not end in a number, shows as a null element.
    """
    listed = strip_text(replace(text, lit(YEAR_SEPARATOR), lit("")))
    years = transform(
        split(listed, "/"),
        lambda piece: regexp_extract(piece, TRAILING_NUMBER_PATTERN, 1).try_cast("int"),
    )
    return when(text.isNull(), expr("array(int(NULL))")).when(
        listed != "", ordered_distinct(years)
    )


def extract_badges(text: Column) -> tuple[Column, Column]:
    """``best_new_music`` and ``best_new_reissue``. Any badge that does not speak of a reissue is the first."""
    is_reissue = lower(text).contains("reissue")
    return is_reissue.eqNullSafe(False).alias("best_new_music"), is_reissue.eqNullSafe(
        True
    ).alias("best_new_reissue")


def raw_tombstones(raw: Column) -> Column:
    """The boxes of the reviewed releases. Without the multi-album widget, any after the first are teasers."""
    only = when(raw.first_tombstone.isNotNull(), array(raw.first_tombstone))
    return when(raw.is_multi_album, raw.listed_tombstones).otherwise(only)


def extract_tombstones(raw: Column) -> Column:
    """Title, years, score, labels and badges of each reviewed release, in page order."""
    return transform(
        raw_tombstones(raw),
        lambda box: struct(
            box.title.alias("title"),
            extract_release_years(box.years).alias("release_years"),
            extract_score(box.score).alias("score"),
            ordered_distinct(box.labels).alias("labels"),
            *extract_badges(box.badge),
        ),
    )
