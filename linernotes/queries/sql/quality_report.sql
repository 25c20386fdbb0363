-- The number of failures of each of the 28 data tests.
WITH reviews_flat AS (SELECT DISTINCT * FROM reviews WHERE review_url IN (SELECT review_url FROM tombstones)),
standard_reviews_flat AS (SELECT * FROM reviews_flat WHERE is_standard_review),
results (table_name, column_name, test, failures) AS (
    SELECT 'reviews', 'review_url', 'unique', count(review_url)
        FROM (SELECT review_url FROM reviews GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'artists', 'artist_id', 'unique', count(artist_id)
        FROM (SELECT artist_id FROM artists GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'tombstones', 'review_tombstone_id', 'unique', count(review_tombstone_id)
        FROM (SELECT review_tombstone_id FROM tombstones GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'reviews_flat', 'review_url', 'unique', count(review_url)
        FROM (SELECT review_url FROM reviews_flat GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'standard_reviews_flat', 'review_url', 'unique', count(review_url)
        FROM (SELECT review_url FROM standard_reviews_flat GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'reviews', 'is_standard_review', 'not_null', count(*)
        FROM reviews WHERE is_standard_review IS NULL
    UNION ALL SELECT 'reviews', 'pub_date', 'not_null', count(*)
        FROM reviews WHERE pub_date IS NULL
    UNION ALL SELECT 'reviews', 'body', 'not_null', count(*)
        FROM reviews WHERE body IS NULL
    UNION ALL SELECT 'artists', 'artist_id', 'not_null', count(*)
        FROM artists WHERE artist_id IS NULL
    UNION ALL SELECT 'artists', 'name', 'not_null', count(*)
        FROM artists WHERE name IS NULL
    UNION ALL SELECT 'tombstones', 'review_tombstone_id', 'not_null', count(*)
        FROM tombstones WHERE review_tombstone_id IS NULL
    UNION ALL SELECT 'tombstones', 'review_url', 'not_null', count(*)
        FROM tombstones WHERE review_url IS NULL
    UNION ALL SELECT 'tombstones', 'picker_index', 'not_null', count(*)
        FROM tombstones WHERE picker_index IS NULL
    UNION ALL SELECT 'tombstones', 'title', 'not_null', count(*)
        FROM tombstones WHERE title IS NULL
    UNION ALL SELECT 'tombstones', 'score', 'not_null', count(*)
        FROM tombstones WHERE score IS NULL
    UNION ALL SELECT 'author_review_map', 'author', 'not_null', count(*)
        FROM author_review_map WHERE author IS NULL
    UNION ALL SELECT 'genre_review_map', 'genre', 'not_null', count(*)
        FROM genre_review_map WHERE genre IS NULL
    UNION ALL SELECT 'tombstone_label_map', 'label', 'not_null', count(*)
        FROM tombstone_label_map WHERE label IS NULL
    UNION ALL SELECT 'tombstone_release_year_map', 'release_year', 'not_null', count(*)
        FROM tombstone_release_year_map WHERE release_year IS NULL
    UNION ALL SELECT 'tombstones', 'review_url', 'relationships', count(review_url)
        FROM tombstones ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'review_url', 'relationships', count(review_url)
        FROM artist_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'author_review_map', 'review_url', 'relationships', count(review_url)
        FROM author_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'genre_review_map', 'review_url', 'relationships', count(review_url)
        FROM genre_review_map ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'artist_review_map', 'artist_id', 'relationships', count(artist_id)
        FROM artist_review_map ANTI JOIN artists USING (artist_id)
    UNION ALL SELECT 'tombstone_label_map', 'review_tombstone_id', 'relationships', count(review_tombstone_id)
        FROM tombstone_label_map ANTI JOIN tombstones USING (review_tombstone_id)
    UNION ALL SELECT 'tombstone_release_year_map', 'review_tombstone_id', 'relationships', count(review_tombstone_id)
        FROM tombstone_release_year_map ANTI JOIN tombstones USING (review_tombstone_id)
    UNION ALL SELECT 'reviews_flat', 'review_url', 'relationships', count(review_url)
        FROM reviews_flat ANTI JOIN reviews USING (review_url)
    UNION ALL SELECT 'standard_reviews_flat', 'review_url', 'relationships', count(review_url)
        FROM standard_reviews_flat ANTI JOIN reviews USING (review_url)
)
SELECT *, failures = 0 AS passed FROM results
