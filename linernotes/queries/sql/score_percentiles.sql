-- The mid-rank of each release's score within its year and overall.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
)
SELECT review_tombstone_id,
       pub_year,
       score,
       (rank() OVER (PARTITION BY pub_year ORDER BY score) - 1 + count(*) OVER (PARTITION BY pub_year, score) / 2)
           / count(*) OVER (PARTITION BY pub_year) AS year_percentile,
       (rank() OVER (ORDER BY score) - 1 + count(*) OVER (PARTITION BY score) / 2)
           / count(*) OVER () AS overall_percentile
FROM releases
