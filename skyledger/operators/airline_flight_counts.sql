-- Flights per airline name departing in 2026.
SELECT al.name AS airline_name, count(*) AS flight_count FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id
WHERE year(f.departure_date_time) = 2026 GROUP BY al.name
