-- Every traveller on airline 1's flights.
SELECT DISTINCT rp.id AS traveller_id, p.id AS passenger_id, p.first_name || ' ' || p.last_name AS passenger_name,
       al.id AS airline_id, al.name AS airline_name, f.flight_number, r.id AS reservation_id, r.status AS reservation_status
FROM reservation_passenger rp
JOIN reservation_flight rf ON rp.reservation_flight_id = rf.id
JOIN reservation r ON rf.reservation_id = r.id
JOIN flight f ON rf.flight_id = f.id
JOIN aircraft ac ON f.aircraft_id = ac.id
JOIN airline al ON ac.airline_id = al.id
JOIN passenger p ON rp.passenger_id = p.id
WHERE ac.airline_id = 1
