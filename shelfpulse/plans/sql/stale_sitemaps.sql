-- Enabled sources without a snapshot dated 2024-12-29 .. 2025-01-05.
SELECT s.sitemap_uid
FROM sitemaps AS s
WHERE s.auto_scrape_enabled
  AND NOT EXISTS (
      SELECT 1 FROM payloads AS p
      WHERE p.sitemap_uid = s.sitemap_uid
        AND CAST(timezone('UTC', p.scraped_at) AS DATE) BETWEEN DATE '2024-12-29' AND DATE '2025-01-05')
