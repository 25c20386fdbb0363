-- Releases in standard reviews whose artist and base title were reviewed earlier.
WITH works AS (
    SELECT DISTINCT review_tombstone_id, title, pub_date, is_standard_review, artist_id,
           trim(lower(split_part(split_part(title, '(', 1), '[', 1)), ' ') AS base_title
    FROM tombstones JOIN reviews USING (review_url) JOIN artist_review_map USING (review_url)
    JOIN artists USING (artist_id)
    WHERE artist_url IS NOT NULL AND title IS NOT NULL
)
SELECT later.review_tombstone_id,
       later.title,
       earlier.review_tombstone_id AS original_tombstone_id,
       earlier.pub_date AS original_pub_date,
       (later.pub_date::DATE - earlier.pub_date::DATE)::INTEGER AS days_between
FROM works later JOIN works earlier USING (artist_id, base_title)
WHERE base_title <> '' AND later.is_standard_review AND earlier.pub_date < later.pub_date
QUALIFY row_number() OVER (
    PARTITION BY later.review_tombstone_id ORDER BY earlier.pub_date, earlier.review_tombstone_id) = 1
