-- Each flight with its airline's non-vegetarian meals.
WITH meals AS (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a)
SELECT f.id AS flight_id, m.id AS meal_id, al.name AS airline_name, m.name AS meal_name, m.meal_type, m.vegetarian
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id JOIN meals m ON m.airline_id = al.id WHERE m.vegetarian = false
