-- What is left of each table and of the archive once the spot-checked reviews are erased.
WITH withdrawn AS (
    SELECT DISTINCT url FROM spot_checks
), uncredited AS (
    SELECT artist_id, min(review_url) AS last_review
    FROM artist_review_map GROUP BY artist_id HAVING bool_and(review_url IN (FROM withdrawn))
), cells (table_name, owner, texts, other_nulls) AS (
    SELECT 'reviews', review_url, [review_url, body], [is_standard_review IS NULL, pub_date IS NULL]
        FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'artists', last_review, [artist_id, name, artist_url], []
        FROM (SELECT DISTINCT * FROM artists) LEFT JOIN uncredited USING (artist_id)
    UNION ALL SELECT 'tombstones', review_url, [review_tombstone_id, review_url, title],
            [picker_index IS NULL, score IS NULL, best_new_music IS NULL, best_new_reissue IS NULL]
        FROM (SELECT DISTINCT * FROM tombstones)
    UNION ALL SELECT 'artist_review_map', review_url, [review_url, artist_id], []
        FROM (SELECT DISTINCT * FROM artist_review_map)
    UNION ALL SELECT 'author_review_map', review_url, [review_url, author], []
        FROM (SELECT DISTINCT * FROM author_review_map)
    UNION ALL SELECT 'genre_review_map', review_url, [review_url, genre], []
        FROM (SELECT DISTINCT * FROM genre_review_map)
    UNION ALL SELECT 'tombstone_label_map', regexp_extract_all(review_tombstone_id, '(?s)^(.*)-[0-9]+$', 1)[1],
            [review_tombstone_id, label], []
        FROM (SELECT DISTINCT * FROM tombstone_label_map)
    UNION ALL SELECT 'tombstone_release_year_map', regexp_extract_all(review_tombstone_id, '(?s)^(.*)-[0-9]+$', 1)[1],
            [review_tombstone_id], [release_year IS NULL]
        FROM (SELECT DISTINCT * FROM tombstone_release_year_map)
    UNION ALL SELECT 'archive', url, [url, html], [review_scrape_ts_utc IS NULL]
        FROM (SELECT DISTINCT * FROM review_pages)
), measured AS (
    SELECT table_name, url IS NULL AS is_kept,
           len(texts) - list_count(texts) + len(list_filter(other_nulls, lambda is_null: is_null)) AS nulls,
           list_sum(list_transform(texts, lambda text: length(text))) AS chars
    FROM cells LEFT JOIN withdrawn ON url = owner
)
SELECT table_name, count(*) AS rows_before,
       count(*) FILTER (NOT is_kept) AS removed_rows,
       count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(nulls) FILTER (is_kept), 0)::BIGINT AS null_cells,
       coalesce(sum(chars) FILTER (is_kept), 0)::BIGINT AS text_chars
FROM measured GROUP BY table_name
