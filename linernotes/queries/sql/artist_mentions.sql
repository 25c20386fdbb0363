-- How often each linked artist is named in reviews that do not credit them.
WITH names AS (
    SELECT DISTINCT artist_id, name,
           list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM artists WHERE artist_url IS NOT NULL
),
bodies AS (
    SELECT DISTINCT review_url, list_transform(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM reviews
),
name_words AS (
    SELECT artist_id, name, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM names
),
body_words AS (SELECT review_url, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM bodies),
mentions AS (
    SELECT artist_id, name, review_url
    FROM name_words JOIN body_words USING (word)
    GROUP BY artist_id, name, length, review_url, position - nth
    HAVING count(*) = length
)
SELECT artist_id, name, count(DISTINCT review_url) AS review_count, count(*) AS mention_count
FROM mentions ANTI JOIN artist_review_map USING (review_url, artist_id)
GROUP BY ALL
