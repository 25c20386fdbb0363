"""Data quality audits for problems that key and null checks cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from linernotes.functions.keys import parent_review_url
from linernotes.functions.markup import IS_TRUNCATED, STRAY_END_TAGS, UNCLOSED_ELEMENTS
from linernotes.functions.text import CHARACTER_REPLACEMENTS
from linernotes.functions.times import timestamp_ntz_literal
from linernotes.operators.dedupe import latest_per_key
from linernotes.operators.fields import (
    extract_release_years,
    extract_score,
    raw_tombstones,
)
from linernotes.operators.partitioning import skew_join
from linernotes.operators.records import RECORD_COLUMNS, parse_pages
from linernotes.operators.rules import is_old_release, is_valid_score
from linernotes.operators.stacking import union_by_position, union_by_name
from linernotes.schemas import REVIEW_OWNED_TABLES, REVIEW_PAGES, Tables
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile

_MICROSECOND_TIMESTAMP_OPTIONS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def _positions(tombstones: DataFrame) -> DataFrame:
    """Summarise tombstones per review and position, using aggregates that duplicate rows do not affect."""
    return tombstones.groupBy("review_url", "picker_index").agg(
        expr("count(DISTINCT review_tombstone_id) > 1 AS shares_position"),
        bool_or(~is_valid_score(col("score"))).alias("has_bad_score"),
        expr("bool_or(best_new_music) AS music_badge"),
        expr("bool_or(best_new_reissue) AS reissue_badge"),
        expr("bool_or(best_new_music IS NULL) AS lacks_music_badge"),
        expr("bool_or(best_new_reissue IS NULL) AS lacks_reissue_badge"),
    )


def _aggregate_review_facts(tables: Tables) -> DataFrame:
    """Return one row per stored review, with the maximum of each audited column across its tables."""
    tombstone_reviews = (
        tables["tombstones"].select("review_tombstone_id", "review_url").distinct()
    )
    years = skew_join(
        tables["tombstone_release_year_map"], tombstone_reviews, "review_tombstone_id"
    )
    facts = union_by_name(
        tables["reviews"].selectExpr(
            "* EXCEPT (body)", "body = '' AS is_empty", "true AS is_stored"
        ),
        _positions(tables["tombstones"]),
        years.select("review_url", "release_year"),
        tables["artist_review_map"].selectExpr("review_url", "true AS has_artist"),
        tables["author_review_map"]
        .filter("author IS NOT NULL")
        .selectExpr("review_url", "true AS has_author"),
    )
    per_review = facts.groupBy("review_url").agg(
        *(
            F.max(column).alias(column)
            for column in facts.columns
            if column != "review_url"
        ),
        count("picker_index").alias("positions"),
        F.min("picker_index").alias("first_position"),
        F.min("release_year").alias("first_year"),
    )
    column_renames = {"picker_index": "last_position", "release_year": "last_year"}
    return per_review.filter("is_stored").withColumnsRenamed(column_renames)


def audit_stored_rules(
    tables: Tables, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per stored review and loader validation rule that it violates."""
    pub_date = col("pub_date")

    def violates_badge_era(badge: str, awarded_since: str) -> Column:
        badge_existed = pub_date >= timestamp_ntz_literal(awarded_since)
        return (badge_existed & col(f"lacks_{badge}")) | (
            ~badge_existed & col(badge).isNotNull()
        )

    is_nonstandard = expr(
        "positions > 1 OR shares_position OR reissue_badge OR first_year != last_year"
    )
    rules = {
        "no_tombstone": col("positions") == 0,
        "no_artist": col("has_artist").isNull(),
        "no_author": col("has_author").isNull(),
        "empty_body": col("is_empty"),
        "early_date": pub_date < timestamp_ntz_literal(profile.first_review_date),
        "score_range": col("has_bad_score"),
        "picker_gap": expr(
            "shares_position OR first_position != 0 OR last_position != positions - 1"
        ),
        "badge_era": violates_badge_era("music_badge", profile.best_new_music_since)
        | violates_badge_era("reissue_badge", profile.best_new_reissue_since),
        "not_standard": col("is_standard_review")
        & (is_nonstandard | is_old_release(col("first_year"), pub_date)),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        _aggregate_review_facts(tables)
        .select("review_url", explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
    )


def find_artist_id_collisions(credits: DataFrame) -> DataFrame:
    """Find artist ids that map to more than one (name, link) pair in ``extract_artist_credits`` output.

    The artists table keeps one pair per id, so it hides both merged and renamed artists.
    """
    # Unpivot names and links so that both are counted in a single scan of the credits.
    unpivoted = credits.selectExpr(
        "artist_id", "stack(2, true, name, false, artist_url) AS (is_name, value)"
    )
    value_counts = unpivoted.groupBy("artist_id", "is_name", "value").agg(
        count("*").alias("pages")
    )
    per_artist = value_counts.groupBy("artist_id").agg(
        count("*").alias("names_and_links"),
        expr("count(value) FILTER (WHERE NOT is_name) AS link_count"),
        expr("count_if(is_name) AS name_count"),
        expr("sum(pages) FILTER (WHERE is_name) AS review_count"),
        expr(
            "min_by(value, struct(-pages, value)) FILTER (WHERE is_name) AS usual_name"
        ),
    )
    return per_artist.filter("names_and_links > 2").selectExpr(
        "artist_id",
        "if(link_count > 1, 'merged_links', 'name_variants') AS kind",
        "link_count",
        "name_count",
        "review_count",
        "usual_name",
    )


def audit_body_characters(reviews: DataFrame) -> DataFrame:
    """Count each character in review bodies other than printable ASCII and line feeds, with an example URL."""
    special_chars = reviews.select("review_url", "body").selectExpr(
        "review_url",
        r"explode(array(regexp_replace(body, r'[\n -~]+', ''))) AS characters",
    )
    occurrences = (
        special_chars.filter("characters != ''")
        .dropDuplicates(["review_url"])
        .selectExpr(
            "review_url",
            "explode(regexp_extract_all(characters, '(?s).', 0)) AS character",
        )
    )
    per_review = occurrences.groupBy(
        "review_url", F.ascii("character").alias("code_point")
    ).count()
    per_character = per_review.groupBy("code_point").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("review_count"),
        F.min("review_url").alias("example_url"),
    )
    return per_character.withColumn(
        "should_be_cleaned", col("code_point").isin(*map(ord, CHARACTER_REPLACEMENTS))
    )


def find_unparseable_values(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Group the unparseable dates, scores and years in each page's latest fetch by format, masking digits as 9.

    Supporting the most common format would recover the most pages.
    """
    raw = col("raw")
    unparsed_fields = [
        struct(lit("pub_date"), when(col("pub_date").isNull(), array(raw.pub_date))),
        struct(
            lit("score"),
            F.filter(
                raw_tombstones(raw).score, lambda text: extract_score(text).isNull()
            ),
        ),
        struct(
            lit("release_years"),
            F.filter(
                raw_tombstones(raw).years,
                lambda text: exists(extract_release_years(text), isnull),
            ),
        ),
    ]
    pages = parse_pages(fetches, profile).select(
        *REVIEW_PAGES.key, array(*unparsed_fields).alias("unread")
    )
    values = (
        latest_per_key(pages, ["url"], ["review_scrape_ts_utc"])
        .selectExpr("url", "inline(unread) AS (field, texts)")
        .selectExpr("url", "field", "explode(array_compact(texts)) AS text")
    )
    return values.groupBy(
        "field", regexp_replace("text", "[0-9]", "9").alias("form")
    ).agg(
        count_distinct("url").alias("page_count"),
        F.min("url").alias("example_url"),
        min_by("text", struct("url", "text")).alias("example_text"),
    )


def find_stale_reviews(loaded: Tables, stored: Tables) -> DataFrame:
    """Count, per stored review and table, the rows that merging the newly ``loaded`` tables would add and remove."""

    def hash_rows(tables: Tables, is_stored: bool) -> DataFrame:
        return union_by_position(
            tables[table.name].select(
                parent_review_url(table).alias("review_url"),
                lit(table.name).alias("table_name"),
                expr(
                    f"unhex(sha2(to_json(struct({', '.join(table.columns)}), {_MICROSECOND_TIMESTAMP_OPTIONS}), 256)) AS content"
                ),
                lit(is_stored).alias("is_stored"),
            )
            for table in REVIEW_OWNED_TABLES
        )

    common_urls = (
        loaded["reviews"]
        .select("review_url")
        .intersect(stored["reviews"].select("review_url"))
    )
    row_hashes = skew_join(
        hash_rows(loaded, False).union(hash_rows(stored, True)),
        common_urls,
        "review_url",
        "left_semi",
    )
    change_flags = row_hashes.groupBy("review_url", "table_name", "content").agg(
        expr("NOT bool_or(is_stored) AS is_added"),
        expr("bool_and(is_stored) AS is_removed"),
    )
    return (
        change_flags.filter("is_added OR is_removed")
        .groupBy("review_url", "table_name")
        .agg(
            count_if("is_added").alias("added_rows"),
            count_if("is_removed").alias("removed_rows"),
        )
    )


def recover_broken_pages(
    fetches: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return the fetches with malformed HTML, with their markup errors and the recovered record.

    ``is_sound`` indicates whether that record would load. A truncated page can pass validation yet
    lack the end of its body, so pages flagged ``is_cut_off`` should be fetched again.
    """
    error_readers = {
        "stray_end_tags": STRAY_END_TAGS,
        "unclosed_elements": UNCLOSED_ELEMENTS,
        "is_cut_off": IS_TRUNCATED,
    }
    pages = parse_pages(fetches, profile, keep, **error_readers).withColumnRenamed(
        "url", "review_url"
    )
    malformed = pages.filter(
        "stray_end_tags > 0 OR unclosed_elements > 0 OR is_cut_off"
    )
    key = ["review_url", "review_scrape_ts_utc", *keep]
    return malformed.select(
        *key, *error_readers, "is_sound", "broken_rules", *RECORD_COLUMNS[1:]
    ).dropDuplicates(key)
