-- Imputed and standardised Age, Parch, SibSp and Fare of every passenger, with training-side statistics.
WITH t AS (SELECT * FROM passengers WHERE CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END = 'train'),
m AS (
    SELECT avg(Age) FILTER (WHERE Age IS NOT NULL AND NOT isnan(Age)) AS age_m,
           avg(Fare) FILTER (WHERE Fare IS NOT NULL AND NOT isnan(Fare)) AS fare_m
    FROM t
), ti AS (
    SELECT CASE WHEN Age IS NULL OR isnan(Age) THEN m.age_m ELSE Age END AS age, Parch, SibSp,
           CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.fare_m ELSE Fare END AS fare
    FROM t, m
), s AS (
    SELECT avg(age) AS am, stddev_samp(age) AS asd, avg(Parch) AS pm, stddev_samp(Parch) AS psd,
           avg(SibSp) AS sm, stddev_samp(SibSp) AS ssd, avg(fare) AS fm, stddev_samp(fare) AS fsd
    FROM ti
), everyone AS (
    SELECT DISTINCT ON (PassengerId) * FROM passengers
)
SELECT e.PassengerId,
       CASE WHEN s.asd = 0 THEN 0.0 ELSE ((CASE WHEN e.Age IS NULL OR isnan(e.Age) THEN m.age_m ELSE e.Age END) - s.am) / s.asd END AS age_s,
       CASE WHEN s.psd = 0 THEN 0.0 ELSE (e.Parch - s.pm) / s.psd END AS parch_s,
       CASE WHEN s.ssd = 0 THEN 0.0 ELSE (e.SibSp - s.sm) / s.ssd END AS sibsp_s,
       CASE WHEN s.fsd = 0 THEN 0.0 ELSE ((CASE WHEN e.Fare IS NULL OR isnan(e.Fare) THEN m.fare_m ELSE e.Fare END) - s.fm) / s.fsd END AS fare_s
FROM everyone e, m, s
