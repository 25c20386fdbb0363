-- Each spot-checked url with its review, if stored, and with all rows that its keys lead to.
WITH credited AS (
    SELECT DISTINCT * FROM artist_review_map LEFT JOIN artists USING (artist_id)
), releases AS (
    SELECT *,
           array(SELECT DISTINCT label FROM tombstone_label_map x
                 WHERE x.review_tombstone_id = t.review_tombstone_id AND label IS NOT NULL ORDER BY 1) AS labels,
           array(SELECT DISTINCT release_year FROM tombstone_release_year_map x
                 WHERE x.review_tombstone_id = t.review_tombstone_id AND release_year IS NOT NULL
                 ORDER BY 1) AS release_years
    FROM (SELECT DISTINCT * FROM tombstones) t
)
SELECT url, r.review_url IS NOT NULL AS is_stored, is_standard_review, pub_date, body,
       (SELECT coalesce(list(struct_pack(artist_id, name, artist_url) ORDER BY artist_id), [])
        FROM credited x WHERE x.review_url = url) AS artists,
       array(SELECT DISTINCT author FROM author_review_map x
             WHERE x.review_url = url AND author IS NOT NULL ORDER BY 1) AS authors,
       array(SELECT DISTINCT genre FROM genre_review_map x
             WHERE x.review_url = url AND genre IS NOT NULL ORDER BY 1) AS genres,
       (SELECT coalesce(list(struct_pack(review_tombstone_id, picker_index, title, score, best_new_music,
                                         best_new_reissue, labels, release_years)
                             ORDER BY picker_index, review_tombstone_id), [])
        FROM releases x WHERE x.review_url = url) AS tombstones
FROM (SELECT DISTINCT url FROM spot_checks)
LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON r.review_url = url
