-- Per UTC day of scrape: distinct updates, distinct ids, deletions and updates received over 48 hours late.
WITH d AS (
    SELECT id, scraped_at, min(ingested_at) AS ingested_at, bool_or(deleted) AS deleted
    FROM record_updates GROUP BY id, scraped_at
)
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS updates,
       CAST(count(DISTINCT id) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE deleted) AS BIGINT) AS deletions,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scraped_at) > 172800000000) AS BIGINT) AS late
FROM d GROUP BY 1
