-- A manual request is skipped when its source was loaded on the request's
-- UTC date, not after the request.
WITH r AS (
    SELECT request_id, sitemap_uid, requested_at,
           CAST(timezone('UTC', requested_at) AS DATE) AS day,
           EXISTS (
               SELECT 1 FROM payloads AS p
               WHERE p.sitemap_uid = q.sitemap_uid
                 AND CAST(timezone('UTC', p.scraped_at) AS DATE) = CAST(timezone('UTC', q.requested_at) AS DATE)
                 AND p.scraped_at <= q.requested_at) AS loaded
    FROM scrape_requests AS q
)
SELECT request_id, sitemap_uid,
       CASE WHEN loaded THEN 'skipped' ELSE 'requested' END AS outcome,
       CASE WHEN loaded THEN day END AS snapshot_date
FROM r
