-- Sources merged with scrape requests: the latest reported name wins; new
-- uids start with refresh off, created at their first request.
WITH named AS (
    SELECT sitemap_uid, sitemap_name,
           row_number() OVER (PARTITION BY sitemap_uid ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM scrape_requests WHERE sitemap_name IS NOT NULL
),
firsts AS (
    SELECT sitemap_uid, min(requested_at) AS first_request FROM scrape_requests GROUP BY sitemap_uid
)
SELECT u.sitemap_uid,
       coalesce(n.sitemap_name, s.name) AS name,
       coalesce(s.auto_scrape_enabled, false) AS auto_scrape_enabled,
       coalesce(s.created_at, f.first_request) AS created_at
FROM (SELECT sitemap_uid FROM sitemaps UNION SELECT sitemap_uid FROM scrape_requests) AS u
LEFT JOIN sitemaps AS s USING (sitemap_uid)
LEFT JOIN (SELECT * FROM named WHERE rn = 1) AS n USING (sitemap_uid)
LEFT JOIN firsts AS f USING (sitemap_uid)
