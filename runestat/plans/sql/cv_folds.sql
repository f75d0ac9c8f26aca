-- Fold of every training-side id: md5 bucket with seed 1992, modulo 3.
SELECT DISTINCT PassengerId,
       CAST(CAST(('0x' || substr(md5('1992:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS fold
FROM passengers WHERE CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END = 'train'
