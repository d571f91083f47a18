-- Airline name with the most booked legs HVX -> JRH in 2025-2026.
SELECT al.name AS airline_name, count(*) AS booked_legs
FROM reservation_flight rf JOIN flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id ON rf.flight_id = f.id
WHERE f.departure_city_code = 'HVX' AND f.arrival_city_code = 'JRH'
  AND f.departure_date_time >= TIMESTAMP '2025-01-01' AND f.departure_date_time < TIMESTAMP '2027-01-01'
GROUP BY al.name ORDER BY booked_legs DESC, airline_name LIMIT 1
