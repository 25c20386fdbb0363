"""Parse review pages into typed, nested records and list the validation rules that each page violates.

Pages are parsed in the task that reads them, before deduplicating to each URL's latest fetch, so the
shuffle carries no HTML, only the fields that the caller uses.
A page that violates no rule is valid (``is_sound``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr

from linernotes.errors import BadInputError
from linernotes.functions.markup import Reader, has
from linernotes.operators import fields, rules
from linernotes.operators.dedupe import make_batch_deduplicator, latest_per_key
from linernotes.operators.extract import annotate_html, scan_html
from linernotes.schemas import REVIEW_PAGES
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile

RECORD_COLUMNS = (
    "review_url",
    "pub_date",
    "body",
    "is_sunday_review",
    "is_standard_review",
    "artists",
    "authors",
    "genres",
    "tombstones",
)
_INTERMEDIATE_COLUMNS = (
    "is_loaded",
    "has_content",
    "has_bare_link",
    "abstract",
    "has_text",
)


@cache
def _build_record_columns(profile: SiteProfile) -> tuple[dict[str, Column], ...]:
    """Build the columns derived from the scanned ``raw`` struct, in steps that each depend on earlier ones."""
    raw = col("raw")
    return (
        {
            "pub_date": fields.extract_pub_date(raw),
            "abstract": raw.abstract,
            "has_text": fields.has_body_text(raw),
            "artists": fields.extract_artists(raw),
            "authors": fields.extract_authors(raw),
            "genres": fields.extract_genres(raw),
            "tombstones": fields.extract_tombstones(raw),
            "has_content": raw.isNotNull(),
            "has_bare_link": fields.has_empty_artist_link(raw),
        },
        {
            "body": coalesce(rules.body_override(profile), fields.extract_body(raw)),
            "is_sunday_review": rules.is_sunday_review(profile),
        },
        {"reason": rules.review_kind(), "broken_rules": rules.broken_rules(profile)},
        {
            "is_standard_review": col("reason").isin(*rules.STANDARD_REVIEW_KINDS),
            "is_complete": expr("has_content AND is_loaded"),
            "is_sound": expr("array_size(broken_rules) = 0"),
        },
    )


def parse_pages(
    fetches: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    keep: Sequence[str] = (),
    *,
    keep_rejects: bool = False,
    skip_outdated: bool = False,
    **readers: Reader,
) -> DataFrame:
    """Parse each fetch into its key, the record fields, ``is_complete``, ``is_sound`` and ``broken_rules``.

    The fields of an invalid page hold whatever could be parsed, and ``raw`` holds the source strings.
    ``keep`` lists extra input columns to pass through, and ``readers`` extract extra fields in
    the same pass. ``keep_rejects`` adds the ``html`` of invalid pages and their ``file_path``, if known.

    There is no shuffle, so duplicate fetches may remain, and ``fetches`` may be a streaming DataFrame.
    ``skip_outdated`` skips parsing a fetch if a later fetch of its URL happens to be in the same batch.
    """
    deduplicator = (
        make_batch_deduplicator(["url"], ["review_scrape_ts_utc"])
        if skip_outdated
        else make_batch_deduplicator(REVIEW_PAGES.key)
    )
    selectors = profile.selectors
    readers = {
        "raw": fields.build_review_reader(selectors),
        "is_loaded": has(selectors.fully_loaded),
        **readers,
    }
    source_columns = ["html", "file_path"] if keep_rejects else []
    if keep_rejects and "file_path" not in fetches.columns:
        fetches = fetches.withColumn("file_path", expr("string(NULL)"))
    if keep_rejects:
        pages = annotate_html(
            fetches.select(*REVIEW_PAGES.key, *keep, *source_columns),
            REVIEW_PAGES.key,
            deduplicator,
            **readers,
        )
    else:
        pages = scan_html(fetches, [*REVIEW_PAGES.key, *keep], deduplicator, **readers)
    for step in _build_record_columns(profile):
        pages = pages.withColumns(step)
    reject_exprs = [f"if(is_sound, NULL, {name}) AS {name}" for name in source_columns]
    return pages.selectExpr(
        f"* EXCEPT ({', '.join([*_INTERMEDIATE_COLUMNS, *source_columns])})",
        *reject_exprs,
    )


def parse_latest_pages(
    fetches: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    keep_rejects: bool = False,
) -> DataFrame:
    """Return the ``parse_pages`` result for each URL's latest fetch."""
    pages = parse_pages(fetches, profile, keep_rejects=keep_rejects, skip_outdated=True)
    return latest_per_key(pages, ["url"], ["review_scrape_ts_utc"])


def select_valid_pages(pages: DataFrame, *expressions: str) -> DataFrame:
    """Select SQL expressions from the valid pages in the direct output of ``parse_pages``.

    Spark would push a plain filter below the parsing projections, and then re-evaluate every field once per rule.
    """
    return pages.selectExpr(
        f"inline(if(is_sound, array(struct({', '.join(expressions)})), NULL))"
    )


def select_valid_records(pages: DataFrame) -> DataFrame:
    """Filter parsed pages to the valid ones, keyed by ``review_url``."""
    return pages.filter("is_sound").withColumnRenamed("url", "review_url")


def parse_reviews(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one nested record for every URL whose latest fetch is valid."""
    return select_valid_records(parse_latest_pages(fetches, profile)).select(
        *RECORD_COLUMNS
    )


def classify_reviews(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return whether each review is a standard review of one new album, with the deciding ``reason``."""
    records = select_valid_records(parse_latest_pages(fetches, profile))
    return records.select(
        "review_url", "is_sunday_review", "is_standard_review", "reason"
    )


def explode_rule_violations(pages: DataFrame) -> DataFrame:
    """Return one row per parsed or quarantined page and violated ``rule``."""
    return pages.select(
        "url", explode("broken_rules").alias("rule"), "review_scrape_ts_utc"
    )


def enforce_valid(pages: DataFrame) -> None:
    """Raise if any parsed page is invalid, reporting one such page, its violated rules and, if known, its file."""
    if (
        invalid_page := pages.filter("NOT is_sound")
        .select("url", "broken_rules", "file_path")
        .first()
    ):
        location = f" in {invalid_page.file_path}" if invalid_page.file_path else ""
        raise BadInputError(
            f"page {invalid_page.url}{location} breaks the rules: {', '.join(invalid_page.broken_rules)}"
        )
