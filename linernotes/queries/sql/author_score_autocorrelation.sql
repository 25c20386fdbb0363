-- The correlation between a critic's scores 1 to 10 reviews apart.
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
numbered AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY pub_date, review_url) AS number FROM written),
pairs AS (
    SELECT b.number - a.number AS reviews_apart, a.score AS earlier, b.score AS later
    FROM numbered a JOIN numbered b USING (author)
)
SELECT reviews_apart::INTEGER AS reviews_apart,
       count(later) AS pair_count,
       if(count(DISTINCT earlier) > 1 AND count(DISTINCT later) > 1, corr(earlier, later), NULL) AS correlation
FROM range(1, 11) distances (reviews_apart) LEFT JOIN pairs USING (reviews_apart)
GROUP BY ALL
