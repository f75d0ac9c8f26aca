-- Least-squares slope of each keyword's rate per record over its category's levels.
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
    SELECT category, level, keyword, sum(n) AS n FROM counts WHERE level <> -1 GROUP BY category, level, keyword
), totals AS (
    SELECT category, level, n AS total_n FROM sums WHERE keyword = 'total' AND n > 0
), seen AS (
    SELECT s.category, s.keyword
    FROM sums s JOIN totals t ON s.category = t.category AND s.level = t.level
    WHERE s.keyword <> 'total'
    GROUP BY s.category, s.keyword
    HAVING sum(s.n) > 0
), trend AS (
    SELECT k.category, k.keyword, count(*) AS levels, regr_slope(COALESCE(s.n, 0) / t.total_n, t.level) AS slope
    FROM seen k
    JOIN totals t ON t.category = k.category
    LEFT JOIN sums s ON s.category = k.category AND s.level = t.level AND s.keyword = k.keyword
    GROUP BY k.category, k.keyword
)
SELECT category, keyword, levels,
       CASE WHEN levels = 1 THEN NULL WHEN abs(slope) < 1e-12 THEN 0 ELSE slope END AS slope
FROM trend
