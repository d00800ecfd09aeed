-- Refresh flag, creation time and last snapshot date per source, newest first.
SELECT s.sitemap_uid, s.auto_scrape_enabled, s.created_at, l.last_scraped,
       row_number() OVER (ORDER BY s.created_at DESC, s.sitemap_uid ASC) AS position
FROM sitemaps AS s
LEFT JOIN (
    SELECT sitemap_uid, max(CAST(timezone('UTC', scraped_at) AS DATE)) AS last_scraped
    FROM payloads GROUP BY sitemap_uid
) AS l USING (sitemap_uid)
