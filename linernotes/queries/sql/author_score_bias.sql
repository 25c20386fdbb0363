-- Each author's scores beside those of the other reviews of the same years.
WITH scored AS (
    SELECT review_url, is_standard_review, pub_date, avg(score) AS score
    FROM (SELECT DISTINCT * FROM tombstones) JOIN (SELECT DISTINCT * FROM reviews) USING (review_url)
    WHERE score BETWEEN 0 AND 10 AND pub_date IS NOT NULL
    GROUP BY ALL
),
written AS (
    SELECT * FROM scored JOIN (SELECT DISTINCT * FROM author_review_map WHERE author IS NOT NULL) USING (review_url)
    WHERE is_standard_review
),
peers AS (
    SELECT a.author, a.pub_year, avg(s.score) AS peer_mean
    FROM (SELECT DISTINCT author, year(pub_date) AS pub_year FROM written) a
    JOIN scored s ON s.is_standard_review AND year(s.pub_date) = a.pub_year
    ANTI JOIN written w ON w.author = a.author AND w.review_url = s.review_url
    GROUP BY ALL
)
SELECT w.author, count(*) AS review_count, avg(score) AS mean_score, median(score) AS median_score,
       min(pub_date) AS first_pub_date, max(pub_date) AS last_pub_date, avg(peer_mean) AS peer_score
FROM written w LEFT JOIN peers p ON p.author = w.author AND p.pub_year = year(w.pub_date)
GROUP BY ALL
