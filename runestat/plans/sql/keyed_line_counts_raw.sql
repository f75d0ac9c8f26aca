-- Counts on raw keys: every single space splits, empty pieces are keywords.
WITH pieces AS (
    SELECT string_split(value, ' ') AS p FROM keyword_lines
), exploded AS (
    SELECT p[1] AS class_level, unnest(list_prepend('total', p[2:])) AS keyword FROM pieces
)
SELECT class_level, keyword, CAST(count(*) AS BIGINT) AS n
FROM exploded
GROUP BY class_level, keyword
