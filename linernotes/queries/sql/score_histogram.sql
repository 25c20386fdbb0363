-- Releases per tenth of a point, for standard and other reviews.
WITH scored AS (
    SELECT DISTINCT review_tombstone_id, is_standard_review, round(score * 10)::INTEGER AS score_tenths
    FROM tombstones JOIN reviews USING (review_url)
    WHERE score BETWEEN 0 AND 10
),
grid AS (
    SELECT is_standard_review, unnest(range(101))::INTEGER AS score_tenths
    FROM (VALUES (true), (false)) flags (is_standard_review)
),
counts AS (
    SELECT is_standard_review, score_tenths, count(review_tombstone_id) AS release_count
    FROM grid LEFT JOIN scored USING (is_standard_review, score_tenths)
    GROUP BY ALL
)
SELECT *,
       sum(release_count) OVER (PARTITION BY is_standard_review ORDER BY score_tenths)
           / nullif(sum(release_count) OVER (PARTITION BY is_standard_review), 0) AS cumulative_share,
       release_count / nullif(avg(release_count) OVER (
           PARTITION BY is_standard_review ORDER BY score_tenths
           ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW), 0) AS neighbour_ratio
FROM counts
