-- The values of each child column that its parent table lacks.
WITH orphans (table_name, column_name, missing_value, parent_table) AS (
    SELECT 'tombstones', 'review_url', review_url, 'reviews'
        FROM tombstones ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'review_url', review_url, 'reviews'
        FROM artist_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'author_review_map', 'review_url', review_url, 'reviews'
        FROM author_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'genre_review_map', 'review_url', review_url, 'reviews'
        FROM genre_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'artist_id', artist_id, 'artists'
        FROM artist_review_map ANTI JOIN artists USING (artist_id)
    UNION ALL SELECT 'tombstone_label_map', 'review_tombstone_id', review_tombstone_id, 'tombstones'
        FROM tombstone_label_map ANTI JOIN tombstones USING (review_tombstone_id)
    UNION ALL SELECT 'tombstone_release_year_map', 'review_tombstone_id', review_tombstone_id, 'tombstones'
        FROM tombstone_release_year_map ANTI JOIN tombstones USING (review_tombstone_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
