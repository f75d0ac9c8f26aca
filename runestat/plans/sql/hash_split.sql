-- Side of every passenger id: md5-based 80/20 split with seed 1991.
SELECT DISTINCT PassengerId, CASE WHEN CAST(('0x' || substr(md5('1991:' || CAST(PassengerId AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'validation' END AS side FROM passengers
