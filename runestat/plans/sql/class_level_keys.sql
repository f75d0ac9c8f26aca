-- Distinct keys of the keyed lines split into category and level.
WITH keys AS (
    SELECT DISTINCT list_filter(string_split(value, ' '), lambda x: x <> '')[1] AS class_level
    FROM keyword_lines
    WHERE len(list_filter(string_split(value, ' '), lambda x: x <> '')) > 0
), parsed AS (
    SELECT
        class_level,
        TRY_CAST(NULLIF(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 2), '') AS INTEGER) AS lvl,
        replace(regexp_extract(class_level, '(?s)^(.+)_([0-9]+)$', 1), '_', ' ') AS cat
    FROM keys
)
SELECT class_level, CASE WHEN lvl IS NULL THEN 'dunno' ELSE cat END AS category, COALESCE(lvl, -1) AS level
FROM parsed
