"""End-to-end pipeline: listings to manifests, fetches to an archive, and the archive to a warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linernotes.operators.frontier import explode_manifest_urls
from linernotes.operators.stacking import count_rows_per_key
from linernotes.operators.views import register_views, with_views
from linernotes.plans.archiving import archive_reviews
from linernotes.plans.collect import collect_manifests
from linernotes.plans.load import build_warehouse
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.archive import read_archives
from linernotes.sources.manifests import read_manifests
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)


def get_stage_folders(out: str) -> tuple[str, str, str]:
    """Return the manifest, archive and warehouse paths of a crawl."""
    return f"{out}/pages", f"{out}/reviews", f"{out}/warehouse"


def crawl_to_warehouse(
    listings: DataFrame,
    fetches: DataFrame,
    out: str,
    *,
    strict: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Warehouse:
    """Build a validated warehouse from one crawl. Each stage reads the published output of the previous one.

    Rerunning with the same ``out`` resumes from the first stage that has not published.
    """
    spark = listings.sparkSession
    manifests_path, archive_path, warehouse_path = get_stage_folders(out)

    def is_finished(folder: str) -> bool:
        finished = Version.latest(spark, folder).number > 0
        log.info("%s %s", "skipping finished" if finished else "building", folder)
        return finished

    if not is_finished(manifests_path):
        collect_manifests(listings, manifests_path, strict=strict, profile=profile)
    if not is_finished(archive_path):
        archive_reviews(
            read_manifests(spark, manifests_path),
            fetches,
            archive_path,
            strict=strict,
            profile=profile,
        )
    if not is_finished(warehouse_path):
        return build_warehouse(
            read_archives(spark, archive_path),
            warehouse_path,
            strict=strict,
            profile=profile,
        )
    warehouse = open_warehouse(spark, warehouse_path)
    register_views(with_views(warehouse))
    return warehouse


def build_review_lineage(spark: SparkSession, out: str) -> DataFrame:
    """Return the first listing page, fetch timestamp and load summary for each review of a finished crawl."""
    manifests_path, archive_path, warehouse_path = get_stage_folders(out)
    tables = open_warehouse(spark, warehouse_path)
    review_url = col("url").alias("review_url")
    listed = (
        explode_manifest_urls(read_manifests(spark, manifests_path))
        .groupBy(review_url)
        .agg(F.min("page").alias("first_page"))
    )
    fetched = read_archives(spark, archive_path).select(
        review_url, "review_scrape_ts_utc"
    )
    loaded = tables["reviews"].select("review_url", "pub_date", "is_standard_review")
    counts = count_rows_per_key(
        tables,
        "review_url",
        artist_count="artist_review_map",
        tombstone_count="tombstones",
    )
    return (
        listed.join(fetched, "review_url")
        .join(loaded, "review_url")
        .join(counts, "review_url")
    )
