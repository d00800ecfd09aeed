-- Manual requests: skipped ones open nothing; the rest open a job whose id
-- is the SHA-256 of 'manual|<request_id>'.
SELECT d.request_id, d.sitemap_uid, d.outcome, r.triggered_by,
       CASE WHEN d.outcome = 'requested' THEN sha256('manual|' || CAST(d.request_id AS VARCHAR)) END AS scrape_job_id
FROM ({{skip_loaded_today}}) AS d
JOIN scrape_requests AS r USING (request_id)
