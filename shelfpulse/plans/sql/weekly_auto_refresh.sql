-- The weekly run of 2025-01-05 02:00 UTC: one requested job per due source,
-- its id the SHA-256 of 'auto_weekly|<uid>|<run time>'.
SELECT sha256('auto_weekly|' || sitemap_uid || '|2025-01-05T02:00:00Z') AS scrape_job_id,
       sitemap_uid,
       'auto_weekly' AS triggered_by,
       'requested' AS status,
       TIMESTAMPTZ '2025-01-05 02:00:00+00' AS created_at
FROM ({{stale_sitemaps}}) AS due
