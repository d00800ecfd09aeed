-- Jobs per source and current status.
SELECT sitemap_uid, status, count(*) AS jobs
FROM ({{reconcile_jobs}}) AS reconciled
GROUP BY sitemap_uid, status
