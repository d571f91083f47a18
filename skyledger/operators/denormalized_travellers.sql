-- One wide row per traveller with its leg, booking, flight and operating airline.
SELECT rp.id AS traveller_id, rp.passenger_id, rp.class_id, rp.travel_type, rp.reservation_flight_id, rf.flight_id,
       rf.reservation_id, r.status, r.trip_type, r.reservation_date, f.departure_date_time, f.departure_city_code,
       f.arrival_city_code, ac.airline_id
FROM (SELECT DISTINCT ON (id) * FROM reservation_passenger) rp
LEFT JOIN reservation_flight rf ON rf.id = rp.reservation_flight_id
LEFT JOIN reservation r ON r.id = rf.reservation_id
LEFT JOIN flight f ON f.id = rf.flight_id
LEFT JOIN aircraft ac ON ac.id = f.aircraft_id
