"""Stage 2: store the content of each listed review in a compressed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linernotes.concurrency import run_concurrently
from linernotes.errors import BadInputError
from linernotes.functions.keys import archive_key
from linernotes.operators.dedupe import first_per_key, latest_per_key
from linernotes.operators.extract import extract_content
from linernotes.operators.frontier import explode_manifest_urls
from linernotes.operators.partitioning import find_existing_keys, sieve, skew_join
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources import archive
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Version

FETCH_QUARANTINE = Table("quarantine", REVIEW_PAGES.columns, REVIEW_PAGES.key)
DAMAGED_LINES = Table(
    "damaged_lines",
    {
        "file_path": "string",
        "line_number": "bigint",
        "loss": "string",
        "damaged_line": "string",
    },
)

_FETCH_KEY = list(REVIEW_PAGES.key)
_RECENCY_ORDER = ["review_scrape_ts_utc", "url"]


def _with_archive_key(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("archive_key", archive_key("url"))


def _filter_newer_than_archived(
    candidates: DataFrame, archived: DataFrame
) -> DataFrame:
    """Return the latest candidate per key, unless the archive already has the same fetch or a later one."""
    combined = candidates.withColumn("is_archived", lit(False)).unionByName(
        archived.withColumn("is_archived", lit(True))
    )
    return latest_per_key(
        combined, ["archive_key"], [*_RECENCY_ORDER, "is_archived"]
    ).filter("NOT is_archived")


def archive_reviews(
    manifests: DataFrame,
    fetches: DataFrame,
    out: str,
    *,
    append: bool = False,
    new_only: bool = False,
    strict: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Version:
    """Archive the extracted content of one complete fetch per listed review.

    The latest fetch is kept, and supersedes an older archived one when appending. With ``new_only``, the
    earliest is kept and archived reviews are skipped before parsing, so an interrupted download can be resumed.
    Incomplete fetches of listed reviews are quarantined, or fail the job if ``strict``.

    Fetches of unlisted URLs are prefiltered before parsing. Deduplication uses only URLs and timestamps;
    the HTML is shuffled once, after content extraction.
    """
    spark = fetches.sparkSession
    current_version = Version.latest(spark, out)
    draft = current_version.draft()
    fetches = fetches.select(*REVIEW_PAGES.columns)
    with temporary_stage(spark) as stage:
        listed_urls, archived = (
            explode_manifest_urls(manifests).select("url").distinct(),
            None,
        )
        if append and current_version.root.exists():
            archived = stage(_with_archive_key(archive.archived_keys(current_version)))
            if new_only:
                listed_urls = (
                    _with_archive_key(listed_urls)
                    .join(archived, "archive_key", "left_anti")
                    .select("url")
                )
        listed_urls = stage(listed_urls)
        extracted = stage(
            extract_content(sieve(fetches, listed_urls, ["url"]), profile)
        )
        incomplete = skew_join(
            extracted.filter("NOT is_complete"), listed_urls, "url", "left_semi"
        )
        if strict and (fetch := incomplete.select(*_FETCH_KEY).first()):
            raise BadInputError(
                f"the fetch of {fetch.url} at {fetch.review_scrape_ts_utc} is incomplete"
            )

        candidates = _with_archive_key(
            skew_join(
                extracted.filter("is_complete").select(*_FETCH_KEY),
                listed_urls,
                "url",
                "left_semi",
            )
        )
        if new_only:
            selected_keys = first_per_key(candidates, ["archive_key"], _RECENCY_ORDER)
        elif archived is None:
            selected_keys = latest_per_key(candidates, ["archive_key"], _RECENCY_ORDER)
        else:
            selected_keys = stage(_filter_newer_than_archived(candidates, archived))
            draft.supersede(
                archive.DATASET,
                find_existing_keys(selected_keys, archived, ["archive_key"]),
            )
        pages = (
            extracted.filter("is_complete")
            .dropDuplicates(_FETCH_KEY)
            .join(selected_keys.select(*_FETCH_KEY), _FETCH_KEY)
        )
        run_concurrently(
            spark,
            lambda: archive.add_archives(draft, pages, append, selected_keys),
            lambda: draft.write_new(FETCH_QUARANTINE, incomplete, replace=not append),
        )
    return draft.publish()


def salvage_archive(
    spark: SparkSession, path: str, out: str, *, strict: bool = False
) -> Version:
    """Copy an archive's intact records to ``out``, and record the file, line and cause of each corrupt one."""
    draft = Version.latest(spark, out).draft()
    with temporary_stage(spark) as stage:
        lines = stage(
            archive.salvage_lines(Version.latest(spark, path, must_exist=True))
        )
        damaged = lines.filter("loss IS NOT NULL")
        if strict and (line := damaged.select("file_path").first()):
            raise BadInputError(f"damaged archive record in {line.file_path}")
        run_concurrently(
            spark,
            lambda: archive.add_archives(
                draft, lines.filter("loss IS NULL"), append=False
            ),
            lambda: draft.write(DAMAGED_LINES, damaged, replace=True),
        )
    return draft.publish()


def build_salvage_report(salvaged: Version) -> DataFrame:
    """Return one row per line of the source archive: ``ok`` with the recovered key and HTML length, or ``damaged``."""
    recovered = archive.archived_pages(salvaged).selectExpr(
        "'ok' AS status", *_FETCH_KEY, "length(html) AS html_chars"
    )
    damaged = salvaged.read(DAMAGED_LINES).selectExpr("'damaged' AS status")
    return recovered.unionByName(damaged, allowMissingColumns=True)
