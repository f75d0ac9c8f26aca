-- Every version of every record and when it was current; a deletion only ends the version before it.
WITH versions AS (
    SELECT id, name, classname, level, descriptionRaw, NULL AS since, false AS deleted FROM records
    UNION ALL
    SELECT DISTINCT id, name, classname, level, descriptionRaw, scraped_at, deleted FROM record_updates
)
SELECT id, name, classname, level, descriptionRaw, timezone('UTC', since) AS valid_from, timezone('UTC', ended) AS valid_to
FROM (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS ended FROM versions)
WHERE NOT deleted
