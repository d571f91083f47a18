-- Flights into HVX, shortest first.
SELECT f.id AS flight_id, f.flight_number, al.name AS airline_name, f.arrival_city_code, f.departure_city_code,
       f.arrival_date_time, f.available_seats, f.duration
FROM flight f JOIN aircraft ac ON f.aircraft_id = ac.id JOIN airline al ON ac.airline_id = al.id WHERE f.arrival_city_code = 'HVX' ORDER BY f.duration, f.id
