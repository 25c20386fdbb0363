-- Active authors by the year of their first review and the years since.
WITH written AS (
    SELECT author, review_url, year(pub_date) AS pub_year, min(year(pub_date)) OVER (PARTITION BY author) AS cohort
    FROM author_review_map JOIN reviews USING (review_url)
    WHERE author IS NOT NULL AND pub_date IS NOT NULL
),
cohorts AS (SELECT cohort, count(DISTINCT author) AS cohort_size FROM written GROUP BY cohort)
SELECT cohort::INTEGER AS cohort_year,
       (pub_year - cohort)::INTEGER AS years_since,
       cohort_size,
       count(DISTINCT author) AS active_authors,
       count(DISTINCT author) / cohort_size AS retention,
       count(DISTINCT review_url) AS review_count
FROM written JOIN cohorts USING (cohort)
GROUP BY cohort, pub_year, cohort_size
