-- Exact ROC points of Fare as a score for Survived, one per distinct fare.
WITH s AS (
    SELECT Fare AS score, count(*) FILTER (WHERE Survived = 1) AS pos, count(*) FILTER (WHERE Survived <> 1) AS neg
    FROM passengers WHERE Fare IS NOT NULL AND NOT isnan(Fare) GROUP BY Fare
), c AS (
    SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
           sum(pos) OVER () AS p, sum(neg) OVER () AS n
    FROM s
)
SELECT score AS threshold, fp / n AS fpr, tp / p AS tpr FROM c
