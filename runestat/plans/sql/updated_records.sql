-- Records after merging the updates: newest scrape per id wins, deletions remove.
WITH win AS (
    SELECT id,
           arg_max(struct_pack(name := name, classname := classname, level := level,
                               descriptionRaw := descriptionRaw, deleted := deleted), scraped_at) AS u,
           max(scraped_at) AS ts
    FROM record_updates
    GROUP BY id
), merged AS (
    SELECT COALESCE(w.id, r.id) AS id,
           CASE WHEN w.id IS NULL THEN r.name ELSE w.u.name END AS name,
           CASE WHEN w.id IS NULL THEN r.classname ELSE w.u.classname END AS classname,
           CASE WHEN w.id IS NULL THEN r.level ELSE w.u.level END AS level,
           CASE WHEN w.id IS NULL THEN r.descriptionRaw ELSE w.u.descriptionRaw END AS descriptionRaw,
           timezone('UTC', w.ts) AS last_scraped_at,
           COALESCE(w.u.deleted, false) AS deleted
    FROM records r FULL OUTER JOIN win w ON r.id = w.id
)
SELECT id, name, classname, level, descriptionRaw, last_scraped_at FROM merged WHERE NOT deleted
