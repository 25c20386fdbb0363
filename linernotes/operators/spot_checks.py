"""Compare stored review bodies with expected values recorded manually from the pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first, left, lit, md5, right, year

from linernotes.functions.text import paragraph_count
from linernotes.operators.partitioning import skew_join, top_n_per_group


def _select_bodies(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr("review_url AS url", "true AS is_stored", "body")


def lookup_body(reviews: DataFrame, url: str) -> DataFrame:
    """Return one row with a URL's ``is_stored`` flag and body. The URL is passed as a literal, never parsed as SQL."""
    matches = _select_bodies(reviews).filter(col("url") == url)
    return matches.agg(
        lit(url).alias("url"),
        (count("*") > 0).alias("is_stored"),
        first("body").alias("body"),
    )


def lookup_bodies(reviews: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``lookup_body`` result for every distinct ``url`` in ``wanted``."""
    urls = wanted.select("url").distinct()
    matches = skew_join(_select_bodies(reviews), urls, "url", "left_semi")
    by_url = urls.unionByName(matches, allowMissingColumns=True).groupBy("url")
    return by_url.agg(
        (count("is_stored") > 0).alias("is_stored"),
        first("body", ignorenulls=True).alias("body"),
    )


def find_spot_check_failures(reviews: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per distinct spot check failure; an empty result means that all checks pass.

    ``problem`` is ``missing_review``, ``paragraph_count`` or ``missing_snippet``. Snippets match
    literally, and a null body is treated as empty.
    """
    bodies = lookup_bodies(reviews, checks).withColumn(
        "body", expr("if(is_stored, coalesce(body, ''), NULL)")
    )
    joined = skew_join(
        checks,
        bodies.withColumn("found_paragraphs", paragraph_count(col("body"))),
        "url",
    )
    failures_sql = """
        CASE WHEN is_stored THEN concat(
            if(paragraphs != found_paragraphs, array(struct('paragraph_count', string(paragraphs))), array()),
            transform(
                filter(coalesce(snippets, array()), snippet -> NOT contains(body, snippet)),
                snippet -> struct('missing_snippet' AS col1, snippet AS col2)))
        ELSE array(struct('missing_review', '')) END"""
    return joined.selectExpr(
        "url", f"inline({failures_sql}) AS (problem, expected)", "found_paragraphs"
    ).distinct()


def draft_spot_checks(
    reviews: DataFrame, checks: DataFrame, per_year: int = 5, snippet_chars: int = 60
) -> DataFrame:
    """Draft checks for a sample of each year's unchecked reviews, to be confirmed manually.

    The sample takes the smallest URL hashes, so it is deterministic across runs.
    """
    drafts = (
        reviews.filter("pub_date IS NOT NULL AND body != ''")
        .select(
            col("review_url").alias("url"),
            year("pub_date").alias("pub_year"),
            paragraph_count(col("body")).alias("paragraphs"),
            left("body", lit(snippet_chars)).alias("opening"),
            right("body", lit(snippet_chars)).alias("closing"),
        )
        .dropDuplicates(["url"])
    )
    unchecked = drafts.join(checks.select("url").distinct(), "url", "left_anti")
    return top_n_per_group(unchecked, ["pub_year"], [md5("url"), "url"], per_year).drop(
        "place"
    )
