-- The fifty best matches, by BM25, for the default search words.
WITH bodies AS (
    SELECT DISTINCT review_url, list_transform(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM reviews WHERE body IS NOT NULL
),
sized AS (SELECT *, count(*) OVER () AS bodies, len(words) / avg(len(words)) OVER () AS relative_length FROM bodies),
hits AS (
    SELECT review_url, bodies, relative_length, count(*) AS uses, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT review_url, bodies, relative_length, unnest(words) AS word FROM sized)
    WHERE word IN ('luminous', 'saxophone', 'winter')
    GROUP BY review_url, bodies, relative_length, word
),
ranked AS (
    SELECT review_url,
           sum(ln(1 + (bodies - holders + 0.5) / (holders + 0.5)) * 2.2 * uses
               / (uses + 1.2 * (0.25 + 0.75 * relative_length))) AS relevance,
           count(*)::INTEGER AS matched_words
    FROM hits GROUP BY review_url
)
SELECT row_number() OVER (ORDER BY round(relevance, 9) DESC, review_url)::INTEGER AS place, *
FROM ranked
QUALIFY place <= 50
