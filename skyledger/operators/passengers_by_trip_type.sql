-- Zanven Air Express travellers booked on 2026-04-15 with a Multi-City trip.
SELECT DISTINCT rp.id AS traveller_id, p.id AS passenger_id, p.first_name, p.last_name, p.date_of_birth,
       p.passport_number, p.email, al.name AS airline_name, f.departure_date_time, f.arrival_date_time,
       f.departure_city_code, f.arrival_city_code, r.trip_type
FROM reservation_passenger rp
JOIN passenger p ON rp.passenger_id = p.id
JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id
JOIN reservation r ON rf.reservation_id = r.id
JOIN flight f ON rf.flight_id = f.id
JOIN aircraft ac ON f.aircraft_id = ac.id
JOIN airline al ON ac.airline_id = al.id
WHERE al.name = 'Zanven Air Express' AND r.trip_type = 'Multi-City'
  AND r.reservation_date >= TIMESTAMP '2026-04-15' AND r.reservation_date < TIMESTAMP '2026-04-16'
