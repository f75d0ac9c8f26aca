-- Frequency-ordered indices of Sex and Embarked on the training side, with the Embarked null bucket.
WITH t AS (SELECT * FROM passengers WHERE CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END = 'train'),
vc AS (
    SELECT 'Sex' AS col, Sex AS value, count(*) AS n FROM t GROUP BY Sex
    UNION ALL SELECT 'Embarked', Embarked, count(*) FROM t GROUP BY Embarked
), seen AS (
    SELECT col, value, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS idx FROM vc WHERE value IS NOT NULL
)
SELECT col AS "column", value, CAST(n AS BIGINT) AS n, CAST(idx AS INTEGER) AS "index" FROM seen
UNION ALL
SELECT 'Embarked', NULL, CAST((SELECT count(*) FROM t WHERE Embarked IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM seen WHERE col = 'Embarked') AS INTEGER)
