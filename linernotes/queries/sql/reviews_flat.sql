-- One row per review that has a release, with every list joined into text.
WITH t AS (SELECT DISTINCT * FROM tombstones),
credited AS (SELECT DISTINCT * FROM artist_review_map JOIN artists USING (artist_id)),
labelled AS (SELECT DISTINCT * FROM t JOIN tombstone_label_map USING (review_tombstone_id)),
dated AS (SELECT DISTINCT * FROM t JOIN tombstone_release_year_map USING (review_tombstone_id))
SELECT review_url,
       is_standard_review,
       (SELECT nullif(count(*), 0)
        FROM credited x WHERE x.review_url = r.review_url) AS artist_count,
       (SELECT string_agg(name, ', ' ORDER BY name)
        FROM credited x WHERE x.review_url = r.review_url) AS artists,
       (SELECT string_agg(title, ', ' ORDER BY picker_index, review_tombstone_id)
        FROM t x WHERE x.review_url = r.review_url) AS title,
       (SELECT string_agg(score::VARCHAR, ', ' ORDER BY picker_index, review_tombstone_id)
        FROM t x WHERE x.review_url = r.review_url) AS score,
       (SELECT string_agg(best_new_music::INTEGER, ', ' ORDER BY picker_index, review_tombstone_id)
        FROM t x WHERE x.review_url = r.review_url) AS best_new_music,
       (SELECT string_agg(best_new_reissue::INTEGER, ', ' ORDER BY picker_index, review_tombstone_id)
        FROM t x WHERE x.review_url = r.review_url) AS best_new_reissue,
       (SELECT string_agg(DISTINCT author, ', ' ORDER BY author)
        FROM author_review_map x WHERE x.review_url = r.review_url) AS authors,
       (SELECT string_agg(DISTINCT genre, ', ' ORDER BY genre)
        FROM genre_review_map x WHERE x.review_url = r.review_url) AS genres,
       (SELECT string_agg(label, ', ' ORDER BY picker_index, review_tombstone_id, label)
        FROM labelled x WHERE x.review_url = r.review_url) AS labels,
       pub_date,
       (SELECT string_agg(release_year, ', ' ORDER BY picker_index, review_tombstone_id, release_year)
        FROM dated x WHERE x.review_url = r.review_url) AS release_year,
       body
FROM (SELECT DISTINCT * FROM reviews) r
WHERE review_url IN (SELECT review_url FROM t)
