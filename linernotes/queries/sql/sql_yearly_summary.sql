-- Standard reviews by year.
WITH standard AS (
    SELECT review_url, pub_date, body,
           first(score ORDER BY picker_index, review_tombstone_id) FILTER (score IS NOT NULL) AS score,
           first(best_new_music ORDER BY picker_index, review_tombstone_id)
               FILTER (best_new_music IS NOT NULL) AS best_new_music
    FROM reviews JOIN tombstones USING (review_url)
    WHERE is_standard_review AND pub_date IS NOT NULL
    GROUP BY review_url, pub_date, body
)
SELECT year(pub_date)::INTEGER AS pub_year,
       count(*) AS review_count,
       avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score,
       median(score) FILTER (score BETWEEN 0 AND 10) AS median_score,
       count(*) FILTER (best_new_music) AS best_new_music_count,
       avg(length(body)) AS mean_body_chars
FROM standard
GROUP BY ALL
