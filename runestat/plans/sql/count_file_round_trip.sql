-- Rows of a count file written from the keyed-line counts: the composite key
-- rebuilt from category and level, the keyword and its count.
WITH pieces AS (
    SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS p FROM keyword_lines
), keyed AS (
    SELECT p[1] AS k, p[2:] AS kws FROM pieces WHERE len(p) > 0
), parsed AS (
    SELECT
        TRY_CAST(NULLIF(regexp_extract(k, '(?s)^(.+)_([0-9]+)$', 2), '') AS INTEGER) AS lvl,
        replace(regexp_extract(k, '(?s)^(.+)_([0-9]+)$', 1), '_', ' ') AS cat,
        kws
    FROM keyed
), exploded AS (
    SELECT
        CASE WHEN lvl IS NULL THEN 'dunno' ELSE cat END AS category,
        COALESCE(lvl, -1) AS level,
        unnest(list_prepend('total', kws)) AS keyword
    FROM parsed
)
SELECT replace(category, ' ', '_') || '_' || CAST(level AS VARCHAR) AS class_level, keyword, CAST(count(*) AS BIGINT) AS n
FROM exploded
GROUP BY category, level, keyword
