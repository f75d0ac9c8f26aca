-- The 14-wide feature vector of every passenger: one-hot Sex index, one-hot Pclass code,
-- one-hot Embarked index (null and unseen ports last) and the four scaled numeric features.
WITH t AS (SELECT * FROM passengers WHERE CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END = 'train'),
sex_idx AS (
    SELECT Sex, row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS i FROM t WHERE Sex IS NOT NULL GROUP BY Sex
), port_idx AS (
    SELECT Embarked, row_number() OVER (ORDER BY count(*) DESC, Embarked) - 1 AS i FROM t WHERE Embarked IS NOT NULL GROUP BY Embarked
), m AS (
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
), parts AS (
    SELECT e.PassengerId, si.i AS sx, e.Pclass AS pc,
           COALESCE(pi.i, (SELECT count(*) FROM port_idx)) AS em,
           CASE WHEN s.asd = 0 THEN 0.0 ELSE ((CASE WHEN e.Age IS NULL OR isnan(e.Age) THEN m.age_m ELSE e.Age END) - s.am) / s.asd END AS a,
           CASE WHEN s.psd = 0 THEN 0.0 ELSE (e.Parch - s.pm) / s.psd END AS p,
           CASE WHEN s.ssd = 0 THEN 0.0 ELSE (e.SibSp - s.sm) / s.ssd END AS b,
           CASE WHEN s.fsd = 0 THEN 0.0 ELSE ((CASE WHEN e.Fare IS NULL OR isnan(e.Fare) THEN m.fare_m ELSE e.Fare END) - s.fm) / s.fsd END AS f
    FROM everyone e LEFT JOIN sex_idx si ON si.Sex = e.Sex LEFT JOIN port_idx pi ON pi.Embarked = e.Embarked, m, s
)
SELECT PassengerId,
       [CASE WHEN sx = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN sx = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN pc = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN pc = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN pc = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN pc = 3 THEN 1.0 ELSE 0.0 END,
        CASE WHEN em = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN em = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN em = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN em = 3 THEN 1.0 ELSE 0.0 END,
        a, p, b, f] AS features
FROM parts
