-- Per table, the rows that a repair sets aside as repeats, as incomplete or as orphans, and those it keeps.
WITH kept_reviews AS (
    SELECT review_url FROM reviews WHERE is_standard_review IS NOT NULL AND pub_date IS NOT NULL AND body IS NOT NULL
),
kept_artists AS (SELECT artist_id FROM artists WHERE name IS NOT NULL),
kept_tombstones AS (
    SELECT review_tombstone_id FROM tombstones
    WHERE title IS NOT NULL AND score IS NOT NULL AND review_url IN (FROM kept_reviews)
),
judged (table_name, copies, is_incomplete, has_parents) AS (
    SELECT 'reviews', copies, review_url NOT IN (FROM kept_reviews), true
        FROM (SELECT *, count(*) AS copies FROM reviews GROUP BY ALL)
    UNION ALL SELECT 'artists', copies, name IS NULL, true
        FROM (SELECT *, count(*) AS copies FROM artists GROUP BY ALL)
    UNION ALL SELECT 'tombstones', copies, title IS NULL OR score IS NULL, review_url IN (FROM kept_reviews)
        FROM (SELECT *, count(*) AS copies FROM tombstones GROUP BY ALL)
    UNION ALL SELECT 'artist_review_map', copies, false,
        review_url IN (FROM kept_reviews) AND artist_id IN (FROM kept_artists)
        FROM (SELECT *, count(*) AS copies FROM artist_review_map GROUP BY ALL)
    UNION ALL SELECT 'author_review_map', copies, author IS NULL, review_url IN (FROM kept_reviews)
        FROM (SELECT *, count(*) AS copies FROM author_review_map GROUP BY ALL)
    UNION ALL SELECT 'genre_review_map', copies, genre IS NULL, review_url IN (FROM kept_reviews)
        FROM (SELECT *, count(*) AS copies FROM genre_review_map GROUP BY ALL)
    UNION ALL SELECT 'tombstone_label_map', copies, label IS NULL, review_tombstone_id IN (FROM kept_tombstones)
        FROM (SELECT *, count(*) AS copies FROM tombstone_label_map GROUP BY ALL)
    UNION ALL SELECT 'tombstone_release_year_map', copies, release_year IS NULL,
        review_tombstone_id IN (FROM kept_tombstones)
        FROM (SELECT *, count(*) AS copies FROM tombstone_release_year_map GROUP BY ALL)
)
SELECT table_name,
       sum(copies)::BIGINT AS stored_rows,
       sum(copies - 1)::BIGINT AS repeat_rows,
       count(*) FILTER (is_incomplete) AS incomplete_rows,
       count(*) FILTER (NOT is_incomplete AND NOT has_parents) AS orphan_rows,
       count(*) FILTER (NOT is_incomplete AND has_parents) AS kept_rows
FROM judged
GROUP BY table_name
