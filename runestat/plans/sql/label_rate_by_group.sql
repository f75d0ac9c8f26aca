-- Share of positive labels per (Sex, Pclass).
SELECT Sex, Pclass, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM passengers GROUP BY Sex, Pclass
