-- Delivered bookings: references checked, parties within every airline's cap.
WITH leg AS (SELECT order_id, unnest(legs).flight_id AS flight_id FROM new_booking),
person AS (SELECT order_id, unnest(travellers) AS p FROM new_booking),
unknown AS (
  SELECT order_id FROM leg WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flight)
  UNION SELECT order_id FROM person WHERE p.passenger_id IS NOT NULL AND p.passenger_id NOT IN (SELECT id FROM passenger)
  UNION SELECT order_id FROM person WHERE p.class_id IS NOT NULL AND p.class_id NOT IN (SELECT id FROM cabin_class)
  UNION SELECT order_id FROM new_booking WHERE booked_by IS NOT NULL AND booked_by NOT IN (SELECT id FROM passenger)
),
large AS (
  SELECT o.order_id FROM new_booking o JOIN leg USING (order_id) JOIN flight f ON f.id = leg.flight_id
  JOIN aircraft ac ON ac.id = f.aircraft_id JOIN airline al ON al.id = ac.airline_id
  WHERE coalesce(o.number_of_passengers, 1) > al.max_passengers_per_booking
),
decided AS (
  SELECT *, CASE WHEN order_id IN (FROM unknown) THEN 'unknown_reference' WHEN order_id IN (FROM large) THEN 'party_size' END AS reason
  FROM new_booking
)
SELECT order_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM reservation) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY order_id) END AS reservation_id,
       CASE WHEN reason IS NULL THEN len(legs) ELSE 0 END AS legs_added,
       CASE WHEN reason IS NULL THEN len(legs) * len(travellers) ELSE 0 END AS travellers_added
FROM decided
