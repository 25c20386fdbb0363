-- Per year and award, how often it was given and to which scores.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
badges AS (
    SELECT pub_year, score, unnest(['best_new_music', 'best_new_reissue']) AS badge,
           unnest([best_new_music, best_new_reissue]) AS won
    FROM releases
),
eligible AS (
    SELECT *, min(score) FILTER (won) OVER (PARTITION BY pub_year, badge) AS lowest FROM badges WHERE won IS NOT NULL
)
SELECT pub_year,
       badge,
       count(*) AS eligible_count,
       count(*) FILTER (won) AS awarded_count,
       avg(won::INTEGER) AS award_rate,
       min(lowest) AS lowest_awarded_score,
       count(*) FILTER (NOT won AND score > lowest) AS passed_over_count
FROM eligible
GROUP BY ALL
