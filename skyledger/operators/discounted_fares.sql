-- First Class fares per flight and the fare after a 25% discount.
WITH fares AS (SELECT a.id AS airline_id, UNNEST(a.fares, recursive := true) FROM airline a)
SELECT f.id AS flight_id, fa.id AS fare_id, ac.code AS aircraft_code, fa.price AS fare,
       CAST(fa.price * 0.75 AS DECIMAL(14,4)) AS discounted_fare
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN fares fa ON fa.airline_id = ac.airline_id
JOIN cabin_class c ON c.id = fa.class_id WHERE c.name = 'First Class'
