-- Per class with accepted records, the levels 1..30 without an accepted record.
WITH accepted AS (
    SELECT DISTINCT classname AS category, TRY_CAST(trim(level, ' ') AS INTEGER) AS level
    FROM records
    WHERE level IS NOT NULL AND regexp_matches(level, '^ *[+-]?[0-9]+ *$')
      AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL AND classname IS NOT NULL
), expected AS (
    SELECT c.category, CAST(l.range AS INTEGER) AS level
    FROM (SELECT DISTINCT category FROM accepted) c, range(1, 31) l
)
SELECT e.category, e.level FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.category = e.category AND a.level = e.level)
