-- Fresh leg ids for accepted new-leg requests, above every existing leg id.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_request WHERE kind = 'new_leg'),
d AS (
  SELECT q.request_id, q.reservation_id, q.flight_id, ac.airline_id,
         CASE WHEN r.id IS NULL OR f.id IS NULL THEN 'unknown_reference'
              WHEN r.number_of_passengers > al.max_passengers_per_booking THEN 'party_size' END AS reason
  FROM req q LEFT JOIN reservation r ON r.id = q.reservation_id LEFT JOIN flight f ON f.id = q.flight_id
  LEFT JOIN aircraft ac ON ac.id = f.aircraft_id LEFT JOIN airline al ON al.id = ac.airline_id
)
SELECT request_id, (SELECT max(id) FROM reservation_flight) + row_number() OVER (ORDER BY request_id) AS new_leg_id,
       reservation_id, flight_id
FROM d WHERE reason IS NULL
