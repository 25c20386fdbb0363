"""Monitor the fetch stream for changes in the site's markup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.markup import fields, first, has
from linernotes.operators.dedupe import make_batch_deduplicator
from linernotes.operators.extract import scan_html
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.scratch import Stage
from linernotes.sources.versions import Draft, Version
from linernotes.streaming.batches import publish_batches
from linernotes.streaming.ledgers import read_latest_by_key, upsert

# Site profile selectors that every review page should match.
REQUIRED_SELECTORS = (
    "artist_list author_list author pub_date abstract body_section body tombstone title score release_years label_list"
).split()
BASELINE_DAYS = 28
TOLERATED_DROP_PERCENT = 1

DAILY_PRESENCE = Table(
    "daily_presence",
    {
        "fetch_date": "date",
        "selector": "string",
        "fetch_count": "bigint",
        "present_count": "bigint",
    },
    key=("fetch_date", "selector"),
)
ALERTS = Table(
    "alerts", {**DAILY_PRESENCE.columns, "share": "double", "baseline_share": "double"}
)


def _with_baselines(version: Version) -> DataFrame:
    """Compare each day's selector match rates with a trailing baseline. The input has only a dozen rows per day."""
    trailing_window = (
        Window.partitionBy("selector")
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    sums = {
        f"earlier_{name}": F.sum(f"{name}_count")
        .over(trailing_window)
        .cast("decimal(16)")
        for name in ("fetch", "present")
    }
    # Cross-multiply so that rounding cannot trigger an alert for a drop exactly at the threshold.
    scaled_drop = "earlier_present * fetch_count - present_count * earlier_fetch"
    return (
        read_latest_by_key(version, DAILY_PRESENCE)
        .withColumns(sums)
        .selectExpr(
            *DAILY_PRESENCE.columns,
            "present_count / fetch_count AS share",
            "double(earlier_present) / double(earlier_fetch) AS baseline_share",
            f"(100 * ({scaled_drop}) > {TOLERATED_DROP_PERCENT} * earlier_fetch * fetch_count) <=> true AS alert",
        )
    )


def start_markup_watch(
    fetches: DataFrame,
    out: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> StreamingQuery:
    """Maintain ``alerts``: days when a required selector's match rate on complete pages fell too far below baseline.

    A late fetch updates its own day and the baselines of later days, and may retract an alert.
    """

    def write_batch(
        batch: DataFrame, stored: Version, draft: Draft, stage: Stage
    ) -> None:
        upsert(draft, DAILY_PRESENCE, batch)
        draft.write(ALERTS, _with_baselines(draft).filter("alert"), replace=True)

    selectors = {name: getattr(profile.selectors, name) for name in REQUIRED_SELECTORS}
    scanned = scan_html(
        fetches,
        REVIEW_PAGES.key,
        make_batch_deduplicator(REVIEW_PAGES.key),
        found=first(
            profile.selectors.content,
            fields(**{name: has(selector) for name, selector in selectors.items()}),
        ),
        is_loaded=has(profile.selectors.fully_loaded),
    )
    flags = [
        struct(lit(selector), col("found")[name].alias("is_present"))
        for name, selector in selectors.items()
    ]
    daily = (
        scanned.filter("found IS NOT NULL AND is_loaded")
        .dropDuplicates(list(REVIEW_PAGES.key))
        .select(to_date("review_scrape_ts_utc"), inline(array(*flags)))
        .toDF("fetch_date", "selector", "is_present")
        .groupBy(*DAILY_PRESENCE.key)
        .agg(
            count("*").alias("fetch_count"),
            count_if("is_present").alias("present_count"),
        )
    )
    return publish_batches(daily, out, write_batch, "update", every)


def markup_shares(spark: SparkSession, out: str) -> DataFrame:
    """Return the match rate, baseline and ``alert`` flag for each day and required selector."""
    return _with_baselines(Version.latest(spark, out, must_exist=True))
