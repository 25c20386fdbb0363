-- Every link of each page's latest manifest, with its address and archive key.
WITH latest AS (
    SELECT * FROM page_manifests QUALIFY row_number() OVER (PARTITION BY page ORDER BY page_scrape_ts_utc DESC) = 1
)
SELECT page, pos, url, 'https://reviews.example' || url AS fetch_url, trim(replace(url, '/', '__'), '_') AS archive_key
FROM (SELECT page, (generate_subscripts(urls, 1) - 1)::INTEGER AS pos, unnest(urls) AS url FROM latest)
WHERE url IS NOT NULL
