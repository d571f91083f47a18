-- The meal schedule, which the denormalised flight table must reproduce.
WITH meals AS (SELECT a.id AS airline_id, UNNEST(a.meals, recursive := true) FROM airline a)
SELECT f.id AS flight_id, f.flight_number, al.name AS airline_name, f.departure_city_code, f.arrival_city_code,
       f.departure_date_time, f.arrival_date_time, m.meal_type, m.vegetarian
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id JOIN meals m ON m.airline_id = al.id WHERE m.vegetarian = false
