-- Every leg travelled by passenger 1.
SELECT DISTINCT rp.id AS traveller_id, p.first_name, p.last_name, rf.id AS leg_id, f.id AS flight_id,
       f.departure_date_time, r.number_of_passengers, c.name AS class_name
FROM reservation_passenger rp
JOIN passenger p ON rp.passenger_id = p.id
JOIN cabin_class c ON rp.class_id = c.id
JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id
JOIN flight f ON rf.flight_id = f.id
JOIN reservation r ON rf.reservation_id = r.id
WHERE rp.passenger_id = 1
