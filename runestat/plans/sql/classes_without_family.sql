-- Accepted categories missing from the family lookup, with their record counts.
WITH accepted AS (
    SELECT id, classname AS category, TRY_CAST(trim(level, ' ') AS INTEGER) AS level
    FROM records
    WHERE level IS NOT NULL AND regexp_matches(level, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL AND classname IS NOT NULL
)
SELECT category AS classname, CAST(count(*) AS BIGINT) AS records
FROM accepted
WHERE category NOT IN (SELECT classname FROM class_families)
GROUP BY category
