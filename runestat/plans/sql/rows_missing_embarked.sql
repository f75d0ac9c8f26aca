-- Passenger rows without a port of embarkation.
SELECT PassengerId, Name, Embarked FROM passengers WHERE Embarked IS NULL
