-- Accepted records per power family and level, and each level's share of its family.
WITH accepted AS (
    SELECT classname AS category, TRY_CAST(trim(level, ' ') AS INTEGER) AS level
    FROM records
    WHERE level IS NOT NULL AND regexp_matches(level, '^ *[+-]?[0-9]+ *$')
      AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL AND classname IS NOT NULL
), per_level AS (
    SELECT f.family, a.level, CAST(count(*) AS BIGINT) AS records
    FROM accepted a LEFT JOIN class_families f ON f.classname = a.category
    GROUP BY f.family, a.level
)
SELECT family, level, records, records * 100.0 / sum(records) OVER (PARTITION BY family) AS share_pct FROM per_level
