-- Runs of fetches of one kind without a pause of more than thirty minutes.
WITH fetches AS (
    SELECT 'listing' AS kind, page::VARCHAR AS target, page_scrape_ts_utc AS ts FROM listing_pages
    UNION SELECT 'review', url, review_scrape_ts_utc FROM review_pages
),
paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY kind ORDER BY ts) + INTERVAL 30 MINUTE AS follows_pause FROM fetches
),
numbered AS (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY kind ORDER BY ts) AS session FROM paused)
SELECT kind, min(ts) AS first_fetch_ts, max(ts) AS last_fetch_ts, count(*) AS fetch_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / nullif(count(*) - 1, 0) AS seconds_per_fetch
FROM numbered
GROUP BY kind, session
