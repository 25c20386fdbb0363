-- The keys behind each failed data test. The views cannot fail theirs.
WITH failures (table_name, column_name, test, culprit) AS (
    SELECT 'reviews', 'review_url', 'unique', review_url
        FROM reviews QUALIFY count(*) OVER (PARTITION BY review_url) > 1
    UNION ALL SELECT 'artists', 'artist_id', 'unique', artist_id
        FROM artists QUALIFY count(*) OVER (PARTITION BY artist_id) > 1
    UNION ALL SELECT 'tombstones', 'review_tombstone_id', 'unique', review_tombstone_id
        FROM tombstones QUALIFY count(*) OVER (PARTITION BY review_tombstone_id) > 1
    UNION ALL SELECT 'reviews', 'is_standard_review', 'not_null', review_url
        FROM reviews WHERE is_standard_review IS NULL
    UNION ALL SELECT 'reviews', 'pub_date', 'not_null', review_url
        FROM reviews WHERE pub_date IS NULL
    UNION ALL SELECT 'reviews', 'body', 'not_null', review_url
        FROM reviews WHERE body IS NULL
    UNION ALL SELECT 'artists', 'artist_id', 'not_null', artist_id
        FROM artists WHERE artist_id IS NULL
    UNION ALL SELECT 'artists', 'name', 'not_null', artist_id
        FROM artists WHERE name IS NULL
    UNION ALL SELECT 'tombstones', 'review_tombstone_id', 'not_null', review_tombstone_id
        FROM tombstones WHERE review_tombstone_id IS NULL
    UNION ALL SELECT 'tombstones', 'review_url', 'not_null', review_tombstone_id
        FROM tombstones WHERE review_url IS NULL
    UNION ALL SELECT 'tombstones', 'picker_index', 'not_null', review_tombstone_id
        FROM tombstones WHERE picker_index IS NULL
    UNION ALL SELECT 'tombstones', 'title', 'not_null', review_tombstone_id
        FROM tombstones WHERE title IS NULL
    UNION ALL SELECT 'tombstones', 'score', 'not_null', review_tombstone_id
        FROM tombstones WHERE score IS NULL
    UNION ALL SELECT 'author_review_map', 'author', 'not_null', review_url
        FROM author_review_map WHERE author IS NULL
    UNION ALL SELECT 'genre_review_map', 'genre', 'not_null', review_url
        FROM genre_review_map WHERE genre IS NULL
    UNION ALL SELECT 'tombstone_label_map', 'label', 'not_null', review_tombstone_id
        FROM tombstone_label_map WHERE label IS NULL
    UNION ALL SELECT 'tombstone_release_year_map', 'release_year', 'not_null', review_tombstone_id
        FROM tombstone_release_year_map WHERE release_year IS NULL
    UNION ALL SELECT 'tombstones', 'review_url', 'relationships', review_url
        FROM tombstones ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'review_url', 'relationships', review_url
        FROM artist_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'author_review_map', 'review_url', 'relationships', review_url
        FROM author_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'genre_review_map', 'review_url', 'relationships', review_url
        FROM genre_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'artist_id', 'relationships', artist_id
        FROM artist_review_map ANTI JOIN artists USING (artist_id)
    UNION ALL SELECT 'tombstone_label_map', 'review_tombstone_id', 'relationships', review_tombstone_id
        FROM tombstone_label_map ANTI JOIN tombstones USING (review_tombstone_id)
    UNION ALL SELECT 'tombstone_release_year_map', 'review_tombstone_id', 'relationships', review_tombstone_id
        FROM tombstone_release_year_map ANTI JOIN tombstones USING (review_tombstone_id)
)
SELECT *, count(*) AS row_count FROM failures GROUP BY ALL
