-- Labels with five releases or more, ranked by their exact mean score.
WITH releases AS (
    SELECT DISTINCT t.*, r.is_standard_review, r.pub_date, year(r.pub_date)::INTEGER AS pub_year
    FROM tombstones t JOIN reviews r USING (review_url)
    WHERE t.score BETWEEN 0 AND 10 AND r.pub_date IS NOT NULL
),
labelled AS (
    SELECT DISTINCT * FROM releases JOIN tombstone_label_map USING (review_tombstone_id) WHERE label <> ''
),
totals AS (
    SELECT label, count(*) AS release_count, sum(round(score * 10)::INTEGER) AS tenths,
           count(*) FILTER (best_new_music) AS best_new_music_count,
           min(pub_year) AS first_year, max(pub_year) AS last_year
    FROM labelled GROUP BY label HAVING count(*) >= 5
)
SELECT label,
       release_count,
       (SELECT count(DISTINCT artist_id) FROM labelled x JOIN artist_review_map USING (review_url)
        WHERE x.label = t.label) AS artist_count,
       tenths / release_count / 10 AS mean_score,
       best_new_music_count,
       first_year,
       last_year,
       (SELECT 1 + count(*) FROM totals x WHERE x.tenths * t.release_count > t.tenths * x.release_count) AS score_rank
FROM totals t
