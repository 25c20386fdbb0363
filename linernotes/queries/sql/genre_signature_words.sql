-- The twenty words most exclusive to each genre, among those not rare in it.
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_size
    FROM (
        SELECT DISTINCT review_url, genre FROM genre_review_map JOIN reviews USING (review_url)
        WHERE genre <> '' AND body IS NOT NULL
    )
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS all_reviews
    FROM (
        SELECT DISTINCT review_url, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS word
        FROM reviews SEMI JOIN tags USING (review_url)
    )
),
counts AS (
    SELECT genre, word, count(*) AS genre_reviews, all_reviews, count(*) / all_reviews AS genre_share
    FROM tags JOIN held USING (review_url)
    GROUP BY genre, genre_size, word, all_reviews
    HAVING count(*) >= 5 AND 100 * count(*) >= genre_size
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY genre_share DESC, genre_reviews DESC, word)::INTEGER AS place,
       word, genre_reviews, all_reviews, genre_share
FROM counts
QUALIFY place <= 20
