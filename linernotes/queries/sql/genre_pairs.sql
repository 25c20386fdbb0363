-- The pairs of genres that share reviews, and their lift over chance.
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS uses
    FROM (SELECT DISTINCT * FROM genre_review_map SEMI JOIN reviews USING (review_url) WHERE genre <> '')
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS review_count, a.uses AS count_a, b.uses AS count_b,
       count(*) * (SELECT count(DISTINCT review_url) FROM tags) / (a.uses * b.uses) AS lift
FROM tags a JOIN tags b ON a.review_url = b.review_url AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.uses, b.uses
