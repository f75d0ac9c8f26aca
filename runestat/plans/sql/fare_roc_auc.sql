-- Exact ROC AUC of Fare as a score for Survived: pairs won, ties counting one half.
WITH s AS (
    SELECT Fare AS score, count(*) FILTER (WHERE Survived = 1) AS pos, count(*) FILTER (WHERE Survived <> 1) AS neg
    FROM passengers WHERE Fare IS NOT NULL AND NOT isnan(Fare) GROUP BY Fare
), c AS (
    SELECT pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp FROM s
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(COALESCE(sum(pos), 0) AS BIGINT) AS positives, CAST(COALESCE(sum(neg), 0) AS BIGINT) AS negatives
FROM c
