-- Each artist's reviews in order, with what came before.
WITH scored AS (
    SELECT review_url, is_standard_review, pub_date, avg(score) AS score
    FROM (SELECT DISTINCT * FROM tombstones) JOIN (SELECT DISTINCT * FROM reviews) USING (review_url)
    WHERE score BETWEEN 0 AND 10 AND pub_date IS NOT NULL
    GROUP BY ALL
)
SELECT artist_id,
       review_url,
       row_number() OVER career AS review_number,
       pub_date,
       score,
       lag(score) OVER career AS previous_score,
       max(score) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_score,
       (pub_date::DATE - lag(pub_date::DATE) OVER career)::INTEGER AS days_since_previous,
       lead(review_url) OVER career IS NULL AS is_latest
FROM scored JOIN (SELECT DISTINCT * FROM artist_review_map) USING (review_url)
WINDOW career AS (PARTITION BY artist_id ORDER BY pub_date, review_url)
