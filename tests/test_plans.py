"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linernotes.operators import (
    normalize,
    partitioning,
    quality,
    records,
    spot_checks,
    views,
)
from linernotes.operators.listings import filter_pages_between, scan_listings
from linernotes.operators.partitioning import skew_join, top_n_per_group
from linernotes.schemas import LISTING_PAGES, REVIEW_PAGES
from linernotes.sources.tables import read_table
from linernotes.sources.warehouse import open_warehouse
from tests.support.rows import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_parses_pages_once_and_shuffles_only_required_columns(spark, data_dir):
    plan = get_executed_plan(
        normalize.genre_review_map(
            records.parse_reviews(read_table(spark, data_dir, REVIEW_PAGES))
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert (
        before_shuffle.count("MapInArrow") == 1 and "partial_max_by" in before_shuffle
    )
    assert not re.search("html|body|tombstones|Python", after_shuffle)
    assert "array_join" not in before_shuffle


def test_python_udf_does_not_return_html_when_keeping_rejects(spark, data_dir, crawl):
    pages_df = records.parse_pages(
        read_table(spark, data_dir, REVIEW_PAGES), keep_rejects=True
    )
    (python_node,) = re.findall(
        r"ArrowEvalPython .*|MapInArrow .*", get_executed_plan(pages_df)
    )
    assert re.search(r"\], \[pythonUDF0#\d+\]", python_node)
    expected = [
        (fetch.url, fetch.ts, None if fetch.record else fetch.html)
        for fetch in crawl.fetches
    ]
    assert_same_rows(pages_df.select(*REVIEW_PAGES.columns).distinct(), expected)


def test_select_valid_pages_does_not_duplicate_parsing_expressions(spark, data_dir):
    pages_df = records.parse_pages(read_table(spark, data_dir, REVIEW_PAGES))
    assert (
        get_executed_plan(
            records.select_valid_pages(pages_df, "url", "tombstones")
        ).count("regexp_extract")
        == 1
    )


def test_page_range_and_url_filters_are_pushed_down(spark, data_dir):
    listings_df = scan_listings(
        filter_pages_between(read_table(spark, data_dir, LISTING_PAGES), 3, 5)
    )
    assert "GreaterThanOrEqual(page,3), LessThanOrEqual(page,5)" in get_executed_plan(
        listings_df
    )
    assert "EqualTo(review_url,/a/)" in get_executed_plan(
        spot_checks.lookup_body(open_warehouse(spark, data_dir)["reviews"], "/a/")
    )


def test_view_query_prunes_unused_tables_and_columns(spark, data_dir):
    plan = get_executed_plan(
        views.standard_reviews_flat(open_warehouse(spark, data_dir)).select(
            "pub_date", "score"
        )
    )
    assert sorted(re.findall(r"/(\w+)\.parquet", plan)) == ["reviews", "tombstones"]
    assert "body" not in plan and "EqualTo(is_standard_review,true)" in plan


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(90_000)
        .groupBy(expr("id DIV 2 AS key"))
        .agg(F.min("id").alias("value"))
    )

    def collect_result_and_plan(joined_df):
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.sum(col("id") + col("value")).alias("total"))
            .agg(F.max("total"))
        )
        return totals_df.collect(), get_executed_plan(totals_df)

    plain_result, plain_plan = collect_result_and_plan(skewed_df.join(lookup_df, "key"))
    skew_result, skew_plan = collect_result_and_plan(
        skew_join(skewed_df, lookup_df, "key")
    )
    assert skew_result == plain_result
    assert "skew=true" in skew_plan and "skew=true" not in plain_plan


@pytest.mark.parametrize("report", [quality.quality_report, quality.quality_failures])
def test_quality_checks_share_file_scans(spark, data_dir, report):
    assert (
        get_executed_plan(
            report(views.with_views(open_warehouse(spark, data_dir)))
        ).count("FileScan")
        <= 12
    )


def test_quality_and_constraint_checks_use_one_scan_per_table_and_one_shuffle(
    spark, data_dir
):
    tables = open_warehouse(spark, data_dir)
    tests = [
        test
        for test in (*quality.DATA_TESTS, *quality.CONSTRAINT_TESTS)
        if test.table in tables
    ]
    plan = get_executed_plan(quality.quality_report(tables, tests))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (8, 1)


def test_failed_constraint_checks_match_constraint_violations(spark, data_dir):
    tables = open_warehouse(spark, data_dir)
    failures = quality.quality_report(tables, quality.CONSTRAINT_TESTS).filter(
        "NOT passed"
    )
    failures = failures.selectExpr(
        "table_name", "if(test = 'unique', 'duplicate_key', 'null_' || column_name)"
    ).collect()
    violations = (
        quality.check_constraints(tables)
        .select("table_name", "rule")
        .distinct()
        .collect()
    )
    assert violations and sorted(map(tuple, failures)) == sorted(map(tuple, violations))


def test_flat_view_adds_labels_and_years_in_one_join(spark, data_dir):
    plan = get_executed_plan(views.reviews_flat(open_warehouse(spark, data_dir)))
    assert plan.count("/tombstones.parquet") == 2 and plan.count("Exchange") <= 12


def test_failing_rows_match_reported_failure_counts(spark, data_dir):
    tables = open_warehouse(spark, data_dir)
    tests = [test for test in quality.DATA_TESTS if test.table == "tombstones"]
    counts = {
        (row.column_name, row.test): row.failures
        for row in quality.quality_report(tables, tests).collect()
    }
    assert counts == {
        (test.column, test.kind): quality.find_failing_rows(tables, test).count()
        for test in tests
    }


def test_prefilter_drops_most_rows_and_join_stays_correct_when_saturated(
    spark, monkeypatch
):
    df = spark.range(3000)
    keys_df = spark.range(0, 9000, 7)
    assert partitioning.sieve(df, keys_df, ["id"]).count() < 750
    monkeypatch.setattr(partitioning, "MAX_SIEVE_WORDS", 2)
    assert sorted(
        row.id for row in partitioning.prefiltered_join(df, keys_df, ["id"]).collect()
    ) == list(range(0, 3000, 7))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan.partition("Exchange")[2])
