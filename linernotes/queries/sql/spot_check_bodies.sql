-- The distinct ways in which the stored bodies fail their spot checks.
WITH checked AS (
    SELECT c.*, r.review_url IS NOT NULL AS is_stored, coalesce(r.body, '') AS body,
           len(string_split(coalesce(r.body, ''), chr(10) || chr(10)))::INTEGER AS found
    FROM spot_checks c LEFT JOIN reviews r ON r.review_url = c.url
)
SELECT url, 'missing_review' AS problem, '' AS expected, NULL::INTEGER AS found_paragraphs
FROM checked WHERE NOT is_stored
UNION
SELECT url, 'paragraph_count', paragraphs::VARCHAR, found FROM checked WHERE is_stored AND paragraphs <> found
UNION
SELECT url, 'missing_snippet', snippet, found
FROM (SELECT *, unnest(snippets) AS snippet FROM checked) WHERE is_stored AND NOT contains(body, snippet)
