-- Updates received after a newer scrape of the same id had already been received.
WITH d AS (
    SELECT id, scraped_at, min(ingested_at) AS ingested_at FROM record_updates GROUP BY id, scraped_at
), s AS (
    SELECT a.id, a.scraped_at, a.ingested_at,
           (SELECT max(b.scraped_at) FROM d b WHERE b.id = a.id AND b.ingested_at < a.ingested_at) AS newer
    FROM d a
)
SELECT id, timezone('UTC', scraped_at) AS scraped_at, timezone('UTC', ingested_at) AS ingested_at,
       timezone('UTC', newer) AS newer_scraped_at
FROM s WHERE newer > scraped_at
