-- The listed reviews that the warehouse lacks, with when and how often they were listed.
SELECT trim(replace(url, '/', '__'), '_') AS archive_key,
       min(url) AS url,
       min(page_scrape_ts_utc) AS first_seen,
       max(page_scrape_ts_utc) AS last_seen,
       count(DISTINCT (page, page_scrape_ts_utc)) AS manifest_count
FROM (SELECT page, page_scrape_ts_utc, unnest(urls) AS url FROM page_manifests)
WHERE url IS NOT NULL AND archive_key NOT IN (SELECT trim(replace(review_url, '/', '__'), '_') FROM reviews)
GROUP BY archive_key
