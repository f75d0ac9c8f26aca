-- Composite keys of accepted (category, level) and whether they parse back.
WITH accepted AS (
    SELECT id, classname AS category, TRY_CAST(trim(level, ' ') AS INTEGER) AS level
    FROM records
    WHERE level IS NOT NULL AND regexp_matches(level, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL AND classname IS NOT NULL
), groups AS (
    SELECT DISTINCT category, level FROM accepted
), keyed AS (
    SELECT category, level, replace(category, ' ', '_') || '_' || CAST(level AS VARCHAR) AS class_level FROM groups
), parsed AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 2), '') AS INTEGER) AS lvl,
           replace(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 1), '_', ' ') AS cat
    FROM keyed
)
SELECT category, level, class_level, COALESCE(lvl IS NOT NULL AND cat = category AND lvl = level, false) AS round_trip
FROM parsed
