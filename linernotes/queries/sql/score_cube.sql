-- Scores by year and genre with all subtotals, each release counting once in a group.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
tagged AS (
    SELECT * FROM releases LEFT JOIN (FROM genre_review_map WHERE genre IS NOT NULL) USING (review_url)
),
members AS (
    SELECT 'year_genre' AS level, pub_year, genre, review_tombstone_id, review_url, score FROM tagged
    UNION SELECT 'year', pub_year, NULL, review_tombstone_id, review_url, score FROM tagged
    UNION SELECT 'genre', NULL, genre, review_tombstone_id, review_url, score FROM tagged
    UNION SELECT 'all', NULL, NULL, review_tombstone_id, review_url, score FROM tagged
)
SELECT level, pub_year, genre, count(*) AS release_count, count(DISTINCT review_url) AS review_count,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM members
GROUP BY ALL
