-- Draft checks for the five unchecked reviews of each year whose urls hash lowest.
SELECT review_url AS url,
       year(pub_date)::INTEGER AS pub_year,
       len(string_split(body, chr(10) || chr(10)))::INTEGER AS paragraphs,
       left(body, 60) AS opening,
       right(body, 60) AS closing
FROM (SELECT DISTINCT * FROM reviews)
WHERE pub_date IS NOT NULL AND body <> '' AND review_url NOT IN (SELECT url FROM spot_checks)
QUALIFY row_number() OVER (PARTITION BY year(pub_date) ORDER BY md5(review_url), review_url) <= 5
