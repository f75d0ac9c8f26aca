-- Area keyword and total counts as columns per (category, level).
WITH parts AS (
    SELECT
        regexp_matches(value, '(?s)^(.*),(.*),(.*)$') AS has3,
        regexp_replace(regexp_extract(value, '(?s)^(.*),(.*),(.*)$', 1), '^ ', '') AS f1,
        regexp_replace(regexp_extract(value, '(?s)^(.*),(.*),(.*)$', 2), '^ ', '') AS f2,
        regexp_replace(regexp_extract(value, '(?s)^(.*),(.*),(.*)$', 3), '^ ', '') AS f3
    FROM count_lines
), fields AS (
    SELECT
        CASE WHEN has3 AND length(f1) >= 2 AND starts_with(f1, '''') AND ends_with(f1, '''')
             THEN substring(f1, 2, length(f1) - 2) END AS class_level,
        CASE WHEN has3 AND length(f2) >= 2 AND starts_with(f2, '''') AND ends_with(f2, '''')
             THEN substring(f2, 2, length(f2) - 2) END AS keyword,
        CASE WHEN has3 AND regexp_matches(f3, '^[0-9]+$') THEN TRY_CAST(f3 AS BIGINT) END AS n
    FROM parts
), keyed AS (
    SELECT
        class_level,
        TRY_CAST(NULLIF(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 2), '') AS INTEGER) AS lvl,
        replace(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 1), '_', ' ') AS cat,
        keyword,
        n
    FROM fields
    WHERE class_level IS NOT NULL AND keyword IS NOT NULL AND n IS NOT NULL
), counts AS (
    SELECT class_level, CASE WHEN lvl IS NULL THEN 'dunno' ELSE cat END AS category,
           COALESCE(lvl, -1) AS level, keyword, n
    FROM keyed
)
SELECT category, level,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'melee'), 0) AS BIGINT) AS melee,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'ranged'), 0) AS BIGINT) AS ranged,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'burst'), 0) AS BIGINT) AS burst,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'blast'), 0) AS BIGINT) AS blast,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'personal'), 0) AS BIGINT) AS personal,
       CAST(COALESCE(sum(n) FILTER (WHERE keyword = 'total'), 0) AS BIGINT) AS total
FROM counts
WHERE keyword IN ('melee', 'ranged', 'burst', 'blast', 'personal', 'total')
GROUP BY category, level
