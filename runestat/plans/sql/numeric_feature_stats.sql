-- Imputation means of Age and Fare and scaling statistics after imputation, from the training side.
WITH t AS (SELECT * FROM passengers WHERE CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END = 'train'),
m AS (
    SELECT avg(Age) FILTER (WHERE Age IS NOT NULL AND NOT isnan(Age)) AS age_m,
           avg(Fare) FILTER (WHERE Fare IS NOT NULL AND NOT isnan(Fare)) AS fare_m
    FROM t
), i AS (
    SELECT CASE WHEN Age IS NULL OR isnan(Age) THEN m.age_m ELSE Age END AS age,
           CAST(Parch AS DOUBLE) AS parch, CAST(SibSp AS DOUBLE) AS sibsp,
           CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.fare_m ELSE Fare END AS fare
    FROM t, m
)
SELECT 'Age' AS "column", (SELECT age_m FROM m) AS impute_mean, avg(age) AS scale_mean, stddev_samp(age) AS scale_std FROM i
UNION ALL SELECT 'Parch', NULL, avg(parch), stddev_samp(parch) FROM i
UNION ALL SELECT 'SibSp', NULL, avg(sibsp), stddev_samp(sibsp) FROM i
UNION ALL SELECT 'Fare', (SELECT fare_m FROM m), avg(fare), stddev_samp(fare) FROM i
