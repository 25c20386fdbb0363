-- Each url's first listing, and its first non-empty fetch in the week from then.
WITH listed AS (
    SELECT url, min(page_scrape_ts_utc) AS listed_ts
    FROM (SELECT page_scrape_ts_utc, unnest(urls) AS url FROM page_manifests)
    WHERE url IS NOT NULL GROUP BY url
),
matched AS (
    SELECT l.url, listed_ts, min(review_scrape_ts_utc) AS fetched_ts
    FROM listed l LEFT JOIN review_pages f
        ON f.url = l.url AND html <> '' AND review_scrape_ts_utc BETWEEN listed_ts AND listed_ts + INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT *, (epoch_us(fetched_ts) - epoch_us(listed_ts)) // 1000000 AS wait_seconds, fetched_ts IS NULL AS is_missed
FROM matched
