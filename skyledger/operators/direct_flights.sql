-- Flights HVX -> JRH departing in 2025 or 2026, with the operating airline.
SELECT f.id AS flight_id, f.flight_number, al.name AS airline_name, f.departure_city_code, f.arrival_city_code,
       f.departure_date_time, f.arrival_date_time, f.duration, f.available_seats
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id
WHERE f.departure_city_code = 'HVX' AND f.arrival_city_code = 'JRH'
  AND f.departure_date_time >= TIMESTAMP '2025-01-01' AND f.departure_date_time < TIMESTAMP '2027-01-01'
ORDER BY f.departure_date_time, f.id
