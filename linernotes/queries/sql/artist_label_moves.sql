-- Moves between labels from one standard review of a linked artist to the next.
WITH signed AS (
    SELECT DISTINCT artist_id, pub_date, label,
           dense_rank() OVER (PARTITION BY artist_id ORDER BY pub_date, review_url) AS step
    FROM reviews JOIN tombstones USING (review_url) JOIN tombstone_label_map USING (review_tombstone_id)
    JOIN artist_review_map USING (review_url) JOIN artists USING (artist_id)
    WHERE is_standard_review AND pub_date IS NOT NULL AND label <> '' AND artist_url IS NOT NULL
)
SELECT a.label AS from_label, b.label AS to_label, count(*) AS move_count,
       count(DISTINCT a.artist_id) AS artist_count, max(b.pub_date) AS last_move_date
FROM signed a JOIN signed b ON b.artist_id = a.artist_id AND b.step = a.step + 1
ANTI JOIN signed kept ON kept.artist_id = a.artist_id AND kept.step = b.step AND kept.label = a.label
ANTI JOIN signed had ON had.artist_id = a.artist_id AND had.step = a.step AND had.label = b.label
GROUP BY ALL
