-- The ten best releases of standard reviews per year and genre.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
names AS (
    SELECT review_url, string_agg(name, ', ' ORDER BY name) AS artists
    FROM (SELECT DISTINCT * FROM artist_review_map JOIN artists USING (artist_id))
    GROUP BY review_url
)
SELECT pub_year,
       genre,
       row_number() OVER (
           PARTITION BY pub_year, genre
           ORDER BY score DESC, coalesce(best_new_music, false) DESC, pub_date, review_tombstone_id)::INTEGER AS place,
       review_tombstone_id,
       title,
       score,
       artists
FROM releases JOIN (SELECT DISTINCT * FROM genre_review_map) USING (review_url) LEFT JOIN names USING (review_url)
WHERE is_standard_review AND genre IS NOT NULL
QUALIFY place <= 10
