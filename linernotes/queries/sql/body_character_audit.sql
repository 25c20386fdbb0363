-- The characters in bodies that are neither printable ASCII nor line feeds.
WITH characters AS (
    SELECT review_url, unicode(unnest(string_split(body, ''))) AS code_point
    FROM (SELECT DISTINCT * FROM reviews WHERE body <> '')
)
SELECT code_point,
       count(*) AS occurrences,
       count(DISTINCT review_url) AS review_count,
       min(review_url) AS example_url,
       code_point IN (160, 8216, 8217, 8220, 8221) AS should_be_cleaned
FROM characters
WHERE code_point <> 10 AND code_point NOT BETWEEN 32 AND 126
GROUP BY code_point
