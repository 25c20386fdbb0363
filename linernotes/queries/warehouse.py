"""Warehouse views, data quality checks and repair queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators import (
    audits,
    lookups,
    normalize,
    profiles,
    quality,
    records,
    spot_checks,
    views,
)
from linernotes.plans import checks, export, maintenance, withdrawal
from linernotes.schemas import REVIEW_PAGES, SPOT_CHECKS
from linernotes.sources.archive import write_archives
from linernotes.sources.scratch import new_scratch_path, stage
from linernotes.sources.tables import read_table
from linernotes.sources.warehouse import open_warehouse


def reviews_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``reviews_flat`` view: one row per review, with each list concatenated."""
    views.register_views(
        {"reviews_flat": views.reviews_flat(open_warehouse(spark, data_dir))}
    )
    return spark.table("reviews_flat")


def standard_reviews_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per standard review, also registered as the view ``standard_reviews_flat``."""
    views.register_views(
        {
            "standard_reviews_flat": views.standard_reviews_flat(
                open_warehouse(spark, data_dir)
            )
        }
    )
    return spark.table("standard_reviews_flat")


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe and profile every table and view column. Also registers the views so that ``DESCRIBE`` matches."""
    tables = open_warehouse(spark, data_dir)
    views.register_views(views.with_views(tables))
    return profiles.describe_warehouse(tables)


def export_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables and views as CSV, then read them back and summarize the result."""
    return export.summarize_export(
        export.export_dataset(
            open_warehouse(spark, data_dir), new_scratch_path(spark, "export")
        )
    )


def lookup_review_bodies(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Return the stored body for ``url`` if given, otherwise for every spot-checked URL."""
    tables = open_warehouse(spark, data_dir)
    if url is not None:
        return spot_checks.lookup_body(tables["reviews"], url)
    lookup_urls = read_table(spark, data_dir, SPOT_CHECKS)
    return spot_checks.lookup_bodies(
        lookups.prefilter_reviews(tables, lookup_urls), lookup_urls
    )


def keyed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables into a warehouse optimized for key lookups and return the full spot-checked reviews."""
    keyed_tables = maintenance.copy_warehouse(
        spark, open_warehouse(spark, data_dir), new_scratch_path(spark, "warehouse")
    )
    return lookups.complete_reviews(
        keyed_tables, read_table(spark, data_dir, SPOT_CHECKS)
    )


def lookup_flat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened rows for the spot-checked reviews, aggregating only the rows that match their keys."""
    return lookups.flat_reviews(
        open_warehouse(spark, data_dir), read_table(spark, data_dir, SPOT_CHECKS)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 data tests on the tables and views, and log the overall result."""
    return checks.run_data_tests(open_warehouse(spark, data_dir)).details


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail each data test."""
    return quality.quality_failures(views.with_views(open_warehouse(spark, data_dir)))


def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows that fail each data test, serialized as JSON for troubleshooting."""
    return checks.find_all_failing_rows(open_warehouse(spark, data_dir))


def spot_check_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hand-written expectations that the stored bodies fail, and log the overall result."""
    return checks.run_spot_checks(
        open_warehouse(spark, data_dir), read_table(spark, data_dir, SPOT_CHECKS)
    ).details


def sample_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate draft spot checks for five unchecked reviews per year."""
    reviews = open_warehouse(spark, data_dir)["reviews"]
    return spot_checks.draft_spot_checks(
        reviews, read_table(spark, data_dir, SPOT_CHECKS)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that are duplicated or whose rows have a null in a required column."""
    return quality.check_constraints(open_warehouse(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no matching parent row."""
    return quality.find_orphan_keys(open_warehouse(spark, data_dir))


def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored reviews that violate the loader's validation rules."""
    return audits.audit_stored_rules(open_warehouse(spark, data_dir))


def stale_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge: return stored reviews that differ from their latest page, with the affected tables."""
    parsed = stage(records.parse_reviews(read_table(spark, data_dir, REVIEW_PAGES)))
    return audits.find_stale_reviews(
        normalize.normalize(parsed), open_warehouse(spark, data_dir)
    )


def body_character_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusual characters remaining in the review bodies."""
    return audits.audit_body_characters(open_warehouse(spark, data_dir)["reviews"])


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the warehouse that passes all tests, and reconcile it with the stored rows."""
    repaired = maintenance.repair_warehouse(
        spark, open_warehouse(spark, data_dir), new_scratch_path(spark, "repaired")
    )
    return maintenance.repair_summary(repaired)


def withdraw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the spot-checked reviews from copies of the archive and warehouse, and summarize what remains."""
    archive_dir = new_scratch_path(spark, "archive")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    write_archives(
        read_table(spark, data_dir, REVIEW_PAGES).dropDuplicates(
            list(REVIEW_PAGES.key)
        ),
        archive_dir,
    )
    maintenance.copy_warehouse(spark, open_warehouse(spark, data_dir), warehouse_dir)
    urls = read_table(spark, data_dir, SPOT_CHECKS)
    output_dir = new_scratch_path(spark, "withdrawal")
    return withdrawal.withdrawal_summary(
        withdrawal.withdraw_reviews(urls, archive_dir, warehouse_dir, output_dir)
    )
