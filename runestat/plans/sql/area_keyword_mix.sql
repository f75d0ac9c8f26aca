-- Share of each chosen area keyword within each chosen category, over kept levels.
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
), sums AS (
    SELECT category, keyword, CAST(sum(n) AS BIGINT) AS n
    FROM counts
    WHERE category IN ('Ironwarden', 'Thornguard', 'Keeper of Cinders', 'Mk2 Sentinel', 'Éclat Duelist') AND keyword IN ('melee', 'ranged', 'burst', 'blast', 'personal') AND (level IS NULL OR level NOT IN (2, 6, 10, 12, 16, 20, 22, 26, 30))
    GROUP BY category, keyword
    HAVING sum(n) > 0
)
SELECT category, keyword, n, n * 100.0 / sum(n) OVER (PARTITION BY category) AS share_pct FROM sums
