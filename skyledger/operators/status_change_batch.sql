-- Seats released per flight by bookings changed to exactly 'Cancelled'.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'status_change'),
b AS (SELECT DISTINCT q.reservation_id FROM req q JOIN reservation r ON r.id = q.reservation_id
      WHERE q.new_status = 'Cancelled' AND (q.old_status IS NULL OR q.old_status <> 'Cancelled')),
rel AS (SELECT rf.flight_id, count(DISTINCT rp.id) AS n FROM b JOIN reservation_flight rf ON rf.reservation_id = b.reservation_id
        JOIN flight f ON f.id = rf.flight_id JOIN reservation_passenger rp ON rp.reservation_flight_id = rf.id GROUP BY 1)
SELECT rel.flight_id, CAST(n AS INTEGER) AS seats_released, CAST(f.available_seats + n AS INTEGER) AS new_available_seats
FROM rel JOIN flight f ON f.id = rel.flight_id
