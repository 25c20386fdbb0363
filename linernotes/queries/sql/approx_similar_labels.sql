-- All pairs of labels that share at least half of the linked artists on either roster.
WITH rosters AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS size
    FROM (
        SELECT DISTINCT label, artist_id
        FROM tombstone_label_map JOIN tombstones USING (review_tombstone_id)
        JOIN artist_review_map USING (review_url) JOIN artists USING (artist_id)
        WHERE label <> '' AND artist_url IS NOT NULL
    )
    QUALIFY size >= 3
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM rosters a JOIN rosters b ON a.artist_id = b.artist_id AND a.label < b.label
GROUP BY a.label, b.label, a.size, b.size
HAVING similarity >= 0.5
