-- Scores by the age of a release when it was reviewed.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
years AS (
    SELECT review_tombstone_id, min(release_year)::BIGINT AS first_year, count(DISTINCT release_year) AS year_count
    FROM tombstone_release_year_map GROUP BY ALL
),
sizes AS (SELECT review_url, count(DISTINCT review_tombstone_id) > 1 AS is_multi_album FROM tombstones GROUP BY ALL)
SELECT CASE WHEN first_year IS NULL THEN 'unknown'
            WHEN pub_year - first_year < 0 THEN 'upcoming'
            WHEN pub_year - first_year < 2 THEN 'current'
            WHEN pub_year - first_year < 10 THEN 'recent'
            ELSE 'archive' END AS age_band,
       is_multi_album,
       count(*) AS release_count,
       count(*) FILTER (year_count > 1) AS several_years_count,
       avg(score) AS mean_score,
       avg((score >= 8)::INTEGER) AS high_score_share
FROM releases JOIN sizes USING (review_url) LEFT JOIN years USING (review_tombstone_id)
GROUP BY ALL
