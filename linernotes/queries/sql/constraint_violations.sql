-- The primary keys that are repeated, or whose rows hold null in a required column.
WITH keyed (table_name, key_1, key_2, has_key, missing) AS (
    SELECT 'reviews', review_url, NULL, true,
           [if(is_standard_review IS NULL, 'is_standard_review', NULL), if(pub_date IS NULL, 'pub_date', NULL),
            if(body IS NULL, 'body', NULL)]
        FROM reviews
    UNION ALL SELECT 'artists', artist_id, NULL, true, [if(name IS NULL, 'name', NULL)] FROM artists
    UNION ALL SELECT 'tombstones', review_tombstone_id, NULL, true,
        [if(title IS NULL, 'title', NULL), if(score IS NULL, 'score', NULL)] FROM tombstones
    UNION ALL SELECT 'artist_review_map', review_url, artist_id::VARCHAR, artist_id IS NOT NULL,
        [if(artist_id IS NULL, 'artist_id', NULL)] FROM artist_review_map
    UNION ALL SELECT 'author_review_map', review_url, author::VARCHAR, author IS NOT NULL,
        [if(author IS NULL, 'author', NULL)] FROM author_review_map
    UNION ALL SELECT 'genre_review_map', review_url, genre::VARCHAR, genre IS NOT NULL,
        [if(genre IS NULL, 'genre', NULL)] FROM genre_review_map
    UNION ALL SELECT 'tombstone_label_map', review_tombstone_id, label::VARCHAR, label IS NOT NULL,
        [if(label IS NULL, 'label', NULL)] FROM tombstone_label_map
    UNION ALL SELECT 'tombstone_release_year_map', review_tombstone_id, release_year::VARCHAR, release_year IS NOT NULL,
        [if(release_year IS NULL, 'release_year', NULL)] FROM tombstone_release_year_map
)
SELECT table_name, 'duplicate_key' AS rule, key_1, key_2, count(*) AS row_count
FROM keyed WHERE has_key GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'null_' || column_name, key_1, key_2, count(*)
FROM (SELECT *, unnest(missing) AS column_name FROM keyed) WHERE column_name IS NOT NULL GROUP BY ALL
