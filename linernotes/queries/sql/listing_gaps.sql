-- The runs of page numbers whose latest manifest is missing or lists nothing.
WITH latest AS (
    SELECT * FROM page_manifests QUALIFY row_number() OVER (PARTITION BY page ORDER BY page_scrape_ts_utc DESC) = 1
),
uncovered AS (
    SELECT page, page - row_number() OVER (ORDER BY page) AS gap
    FROM (SELECT unnest(generate_series(1, max(page))) AS page FROM latest)
    WHERE page NOT IN (SELECT page FROM latest WHERE list_count(urls) > 0)
)
SELECT min(page) AS start_page, max(page) AS end_page, count(*) AS page_count FROM uncovered GROUP BY gap
