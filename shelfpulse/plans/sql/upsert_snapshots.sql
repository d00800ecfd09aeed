-- One snapshot per source and UTC day: the load with the latest scraped_at,
-- ties to the larger job id.
SELECT sitemap_uid, snapshot_date, snapshot_time, scrape_job_id
FROM (
    SELECT sitemap_uid,
           CAST(timezone('UTC', scraped_at) AS DATE) AS snapshot_date,
           scraped_at AS snapshot_time,
           scrape_job_id,
           row_number() OVER (
               PARTITION BY sitemap_uid, CAST(timezone('UTC', scraped_at) AS DATE)
               ORDER BY scraped_at DESC, scrape_job_id DESC) AS rn
    FROM payloads
) AS ranked
WHERE rn = 1
