-- Current state of every updated id whose newest scrape is not a deletion.
WITH win AS (
    SELECT id, arg_max(struct_pack(classname := classname, level := level, deleted := deleted), scraped_at) AS u,
           max(scraped_at) AS ts
    FROM record_updates
    GROUP BY id
)
SELECT id, u.classname AS classname, u.level AS level, timezone('UTC', ts) AS scraped_at
FROM win WHERE NOT u.deleted
