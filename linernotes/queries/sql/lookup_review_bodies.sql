-- The stored body of each spot-checked url.
SELECT DISTINCT c.url, r.review_url IS NOT NULL AS is_stored, r.body
FROM spot_checks c LEFT JOIN reviews r ON r.review_url = c.url
