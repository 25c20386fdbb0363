-- The flat rows of the spot-checked reviews.
WITH t AS (
    SELECT DISTINCT *, (picker_index, review_tombstone_id) AS place
    FROM tombstones WHERE review_url IN (SELECT url FROM spot_checks)
), releases AS (
    SELECT review_url, string_agg(title, ', ' ORDER BY place) AS title,
           string_agg(score::VARCHAR, ', ' ORDER BY place) AS score,
           string_agg(best_new_music::INTEGER, ', ' ORDER BY place) AS best_new_music,
           string_agg(best_new_reissue::INTEGER, ', ' ORDER BY place) AS best_new_reissue
    FROM t GROUP BY review_url
), credited AS (
    SELECT review_url, count(*) AS artist_count, string_agg(name, ', ' ORDER BY name) AS artists
    FROM (SELECT DISTINCT * FROM artist_review_map JOIN artists USING (artist_id)) GROUP BY review_url
), written AS (
    SELECT review_url, string_agg(DISTINCT author, ', ' ORDER BY author) AS authors FROM author_review_map GROUP BY ALL
), tagged AS (
    SELECT review_url, string_agg(DISTINCT genre, ', ' ORDER BY genre) AS genres FROM genre_review_map GROUP BY ALL
), labelled AS (
    SELECT review_url, string_agg(label, ', ' ORDER BY place, label) AS labels
    FROM (SELECT DISTINCT * FROM t JOIN tombstone_label_map USING (review_tombstone_id)) GROUP BY review_url
), dated AS (
    SELECT review_url, string_agg(release_year, ', ' ORDER BY place, release_year) AS release_year
    FROM (SELECT DISTINCT * FROM t JOIN tombstone_release_year_map USING (review_tombstone_id)) GROUP BY review_url
)
SELECT review_url, is_standard_review, artist_count, artists, title, score, best_new_music, best_new_reissue,
       authors, genres, labels, pub_date, release_year, body
FROM (SELECT DISTINCT * FROM reviews) JOIN releases USING (review_url)
LEFT JOIN credited USING (review_url) LEFT JOIN written USING (review_url) LEFT JOIN tagged USING (review_url)
LEFT JOIN labelled USING (review_url) LEFT JOIN dated USING (review_url)
