"""Spark SQL definitions of the two flat views, for storing in a catalog.

They mirror the query plan in ``views``, and the tests check that the two implementations agree.
"""

from __future__ import annotations

from typing import NamedTuple

from linernotes.functions.text import LIST_SEPARATOR
from linernotes.operators.views import FLAT_COLUMNS, STANDARD_FLAT_COLUMNS


class View(NamedTuple):
    """The columns of a flat view, and the SQL predicate that filters its reviews."""

    columns: tuple[str, ...]
    wanted: str


VIEWS = {
    "reviews_flat": View(FLAT_COLUMNS, "true"),
    "standard_reviews_flat": View(STANDARD_FLAT_COLUMNS, "is_standard_review"),
}

_SCORE_STRINGS_SQL = "transform(boxes.score, s -> if(contains(string(s), 'E'), format_number(s, '0.0' || repeat('#', 330)), string(s)))"


def _array_join_sql(array_sql: str) -> str:
    return f"if(array_max({array_sql}) IS NULL, NULL, array_join(CAST({array_sql} AS array<string>), '{LIST_SEPARATOR}'))"


def build_view_sql(view: View, namespace: str, buckets: int) -> str:
    """Build a view's query over the tables in ``namespace``. ``buckets`` is their bucket count, or 0 if unbucketed."""
    repartition_hint = f"/*+ REPARTITION({buckets}, review_url) */" if buckets else ""
    return f"""
        WITH release_group AS (
            SELECT review_url, sort_array(collect_set(
                struct(picker_index, review_tombstone_id, title, score, best_new_music, best_new_reissue))) AS boxes
            FROM {namespace}.tombstones GROUP BY review_url
        ), artist_group AS (
            SELECT review_url, sort_array(collect_set(struct(name, artist_id))) AS credited
            FROM (
                SELECT {repartition_hint} review_url, artist_id, name
                FROM {namespace}.artist_review_map
                JOIN (SELECT DISTINCT artist_id AS id, name FROM {namespace}.artists)
                ON xxhash64(artist_id) = xxhash64(id) AND artist_id = id
            ) GROUP BY review_url
        ), author_group AS (
            SELECT review_url, sort_array(collect_set(author)) AS bylines
            FROM {namespace}.author_review_map GROUP BY review_url
        ), genre_group AS (
            SELECT review_url, sort_array(collect_set(genre)) AS tags
            FROM {namespace}.genre_review_map GROUP BY review_url
        ), label_and_year_group AS (
            SELECT review_url, sort_array(collect_set(struct(picker_index, id, label, release_year))) AS entries
            FROM (
                SELECT {repartition_hint} *
                FROM (
                    SELECT review_tombstone_id, label, NULL AS release_year FROM {namespace}.tombstone_label_map
                    UNION ALL
                    SELECT review_tombstone_id, NULL, release_year FROM {namespace}.tombstone_release_year_map
                )
                JOIN (SELECT DISTINCT review_tombstone_id AS id, review_url, picker_index FROM {namespace}.tombstones)
                ON xxhash64(review_tombstone_id) = xxhash64(id) AND review_tombstone_id = id
            ) GROUP BY review_url
        ), wanted_reviews AS (
            SELECT review_url, first(is_standard_review) AS is_standard_review, first(pub_date) AS pub_date,
                   first(body) AS body
            FROM {namespace}.reviews WHERE {view.wanted} GROUP BY review_url
        ), flat AS (
            SELECT wanted_reviews.*,
                   bigint(array_size(credited)) AS artist_count,
                   {_array_join_sql("credited.name")} AS artists,
                   {_array_join_sql("boxes.title")} AS title,
                   {_array_join_sql(_SCORE_STRINGS_SQL)} AS score,
                   {_array_join_sql("CAST(boxes.best_new_music AS array<int>)")} AS best_new_music,
                   {_array_join_sql("CAST(boxes.best_new_reissue AS array<int>)")} AS best_new_reissue,
                   {_array_join_sql("bylines")} AS authors,
                   {_array_join_sql("tags")} AS genres,
                   {_array_join_sql("entries.label")} AS labels,
                   {_array_join_sql("entries.release_year")} AS release_year,
                   get(array_compact(boxes.score), 0) AS first_score,
                   get(array_compact(boxes.best_new_music), 0) AS first_best_new_music,
                   get(array_compact(entries.release_year), 0) AS first_release_year
            FROM wanted_reviews
            JOIN release_group USING (review_url)
            LEFT JOIN artist_group USING (review_url)
            LEFT JOIN author_group USING (review_url)
            LEFT JOIN genre_group USING (review_url)
            LEFT JOIN label_and_year_group USING (review_url)
        )
        SELECT {", ".join(view.columns)} FROM flat
    """
