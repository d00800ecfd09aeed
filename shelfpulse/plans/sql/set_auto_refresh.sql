-- Refresh flag after applying changes in (requested_at, change_id) order;
-- the latest change listing a registered source decides.
WITH listed AS (
    SELECT DISTINCT change_id, enabled, requested_at, unnest(sitemap_uids) AS sitemap_uid
    FROM auto_refresh_requests
),
ranked AS (
    SELECT l.sitemap_uid, l.enabled,
           row_number() OVER (PARTITION BY l.sitemap_uid ORDER BY l.requested_at DESC, l.change_id DESC) AS rn
    FROM listed AS l JOIN sitemaps AS s USING (sitemap_uid)
)
SELECT s.sitemap_uid, coalesce(r.enabled, s.auto_scrape_enabled) AS auto_scrape_enabled
FROM sitemaps AS s
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) AS r USING (sitemap_uid)
