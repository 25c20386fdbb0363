-- Each genre's releases per month, and over the trailing twelve months.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
monthly AS (SELECT review_url, score, date_trunc('month', pub_date)::DATE AS month FROM releases),
tagged AS (
    SELECT * FROM monthly JOIN (SELECT DISTINCT * FROM genre_review_map WHERE genre IS NOT NULL) USING (review_url)
),
calendar AS (
    SELECT genre, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS pub_month
    FROM tagged GROUP BY genre
),
series AS (
    SELECT c.genre, pub_month, count(*) FILTER (month = pub_month) AS release_count,
           count(score) AS trailing_count, avg(score) AS trailing_mean_score
    FROM calendar c
    LEFT JOIN tagged t ON t.genre = c.genre AND date_diff('month', month, pub_month) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT *, trailing_count / (
           SELECT nullif(count(*), 0) FROM monthly WHERE date_diff('month', month, pub_month) BETWEEN 0 AND 11
       ) AS trailing_share
FROM series
