-- Frequencies of Sex, Embarked and Pclass values, null included.
SELECT 'Sex' AS "column", Sex AS value, CAST(count(*) AS BIGINT) AS n FROM passengers GROUP BY Sex
UNION ALL
SELECT 'Embarked', Embarked, CAST(count(*) AS BIGINT) FROM passengers GROUP BY Embarked
UNION ALL
SELECT 'Pclass', CAST(Pclass AS VARCHAR), CAST(count(*) AS BIGINT) FROM passengers GROUP BY Pclass
