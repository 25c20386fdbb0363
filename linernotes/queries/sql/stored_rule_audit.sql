-- The stored reviews that break a rule of the loader.
WITH t AS (SELECT DISTINCT * FROM tombstones JOIN reviews USING (review_url))
SELECT review_url, 'no_tombstone' AS rule FROM reviews ANTI JOIN tombstones USING (review_url)
UNION SELECT review_url, 'no_artist' FROM reviews ANTI JOIN artist_review_map USING (review_url)
UNION SELECT review_url, 'no_author'
    FROM reviews ANTI JOIN (FROM author_review_map WHERE author IS NOT NULL) USING (review_url)
UNION SELECT review_url, 'empty_body' FROM reviews WHERE body = ''
UNION SELECT review_url, 'early_date' FROM reviews WHERE pub_date < '1999-01-01'
UNION SELECT review_url, 'score_range' FROM t WHERE score NOT BETWEEN 0 AND 10
UNION SELECT review_url, 'picker_gap'
    FROM t GROUP BY review_url HAVING list(picker_index::BIGINT ORDER BY picker_index) <> range(count(*))
UNION SELECT review_url, 'badge_era'
    FROM t WHERE (best_new_music IS NULL) <> (pub_date < '2003-01-15')
              OR (best_new_reissue IS NULL) <> (pub_date < '2009-01-08')
UNION SELECT review_url, 'not_standard'
    FROM t LEFT JOIN tombstone_release_year_map USING (review_tombstone_id)
    WHERE is_standard_review
    GROUP BY review_url
    HAVING count(DISTINCT review_tombstone_id) > 1 OR bool_or(best_new_reissue)
        OR count(DISTINCT release_year) > 1 OR bool_or(release_year < year(pub_date) - 1)
