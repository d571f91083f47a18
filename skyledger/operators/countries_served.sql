-- Distinct countries of the city list.
SELECT DISTINCT country FROM city_code
