-- Rows, non-null values and nulls of every passenger column.
WITH c AS (
    SELECT count(*) AS r, count(PassengerId) AS c1, count(Survived) AS c2, count(Pclass) AS c3, count(Name) AS c4,
           count(Sex) AS c5, count(Age) AS c6, count(SibSp) AS c7, count(Parch) AS c8, count(Ticket) AS c9,
           count(Fare) AS c10, count(Cabin) AS c11, count(Embarked) AS c12
    FROM passengers
), l AS (
    SELECT r, unnest(['PassengerId', 'Survived', 'Pclass', 'Name', 'Sex', 'Age', 'SibSp', 'Parch', 'Ticket', 'Fare', 'Cabin', 'Embarked']) AS column_name,
           unnest([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12]) AS non_null
    FROM c
)
SELECT column_name AS "column", CAST(r AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null,
       CAST(r - non_null AS BIGINT) AS nulls
FROM l
