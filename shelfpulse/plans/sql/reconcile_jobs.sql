-- Job status from its events in (ts, event_id) order.  States only move
-- forward, so the fold is: the first event leaving 'requested', then the
-- first later one leaving 'running', then the first later one leaving
-- 'ingesting'.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.scrape_job_id, e.ts, e.event, e.scraper_job_id, e.message
    FROM job_events AS e
    WHERE e.scrape_job_id IN (SELECT scrape_job_id FROM scrape_jobs)
),
s1 AS (
    SELECT * FROM (
        SELECT ev.*, row_number() OVER (PARTITION BY scrape_job_id ORDER BY ts, event_id) AS rn
        FROM ev WHERE event IN ('started', 'start_failed')) AS x
    WHERE rn = 1
),
s2 AS (
    SELECT * FROM (
        SELECT ev.*, row_number() OVER (PARTITION BY ev.scrape_job_id ORDER BY ev.ts, ev.event_id) AS rn
        FROM ev JOIN s1 ON ev.scrape_job_id = s1.scrape_job_id
        WHERE s1.event = 'started'
          AND ev.event IN ('remote_finished', 'remote_failed', 'remote_stopped')
          AND (ev.ts > s1.ts OR (ev.ts = s1.ts AND ev.event_id > s1.event_id))) AS x
    WHERE rn = 1
),
s3 AS (
    SELECT * FROM (
        SELECT ev.*, row_number() OVER (PARTITION BY ev.scrape_job_id ORDER BY ev.ts, ev.event_id) AS rn
        FROM ev JOIN s2 ON ev.scrape_job_id = s2.scrape_job_id
        WHERE s2.event = 'remote_finished'
          AND ev.event IN ('ingest_ok', 'ingest_failed')
          AND (ev.ts > s2.ts OR (ev.ts = s2.ts AND ev.event_id > s2.event_id))) AS x
    WHERE rn = 1
)
SELECT j.scrape_job_id, j.sitemap_uid,
       CASE WHEN s1.event IS NULL THEN 'requested'
            WHEN s1.event = 'start_failed' THEN 'failed'
            WHEN s2.event IS NULL THEN 'running'
            WHEN s2.event <> 'remote_finished' THEN 'failed'
            WHEN s3.event IS NULL THEN 'ingesting'
            WHEN s3.event = 'ingest_ok' THEN 'finished'
            ELSE 'failed' END AS status,
       CASE WHEN s1.event = 'started' THEN s1.scraper_job_id END AS scraper_job_id,
       CASE WHEN s2.event IN ('remote_failed', 'remote_stopped') THEN s2.ts
            WHEN s3.event = 'ingest_ok' THEN s3.ts END AS finished_at,
       CASE WHEN s1.event = 'start_failed' THEN s1.message
            WHEN s3.event = 'ingest_failed' THEN s3.message END AS error_message
FROM scrape_jobs AS j
LEFT JOIN s1 USING (scrape_job_id)
LEFT JOIN s2 USING (scrape_job_id)
LEFT JOIN s3 USING (scrape_job_id)
