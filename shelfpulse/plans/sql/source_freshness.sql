-- Per source as of 2025-01-05: last snapshot, its age, whether due, and
-- the newest job with its status.
WITH last AS (
    SELECT sitemap_uid, max(CAST(timezone('UTC', scraped_at) AS DATE)) AS last_snapshot_date
    FROM payloads WHERE CAST(timezone('UTC', scraped_at) AS DATE) <= DATE '2025-01-05' GROUP BY sitemap_uid
),
due AS ({{stale_sitemaps}}),
newest AS (
    SELECT sitemap_uid, scrape_job_id AS latest_job_id FROM (
        SELECT sitemap_uid, scrape_job_id,
               row_number() OVER (PARTITION BY sitemap_uid ORDER BY created_at DESC, scrape_job_id DESC) AS rn
        FROM scrape_jobs) AS x
    WHERE rn = 1
),
st AS ({{reconcile_jobs}})
SELECT s.sitemap_uid, s.auto_scrape_enabled, l.last_snapshot_date,
       CAST(DATE '2025-01-05' - l.last_snapshot_date AS INTEGER) AS days_since_snapshot,
       s.sitemap_uid IN (SELECT sitemap_uid FROM due) AS due,
       n.latest_job_id, st.status AS latest_job_status
FROM sitemaps AS s
LEFT JOIN last AS l USING (sitemap_uid)
LEFT JOIN newest AS n USING (sitemap_uid)
LEFT JOIN st ON st.scrape_job_id = n.latest_job_id
