-- Seated travellers on live bookings per flight and cabin against the cabin's seats.
WITH trav AS (SELECT DISTINCT ON (id) id, reservation_flight_id, class_id, travel_type FROM reservation_passenger),
per_cabin AS (
  SELECT rf.flight_id, t.class_id AS cabin_id, count(*) AS seated
  FROM trav t JOIN reservation_flight rf ON t.reservation_flight_id = rf.id
  JOIN reservation r ON r.id = rf.reservation_id
  WHERE lower(trim(r.status)) <> 'cancelled'
    AND (t.travel_type IS NULL OR lower(trim(t.travel_type)) NOT IN ('inlap', 'lap'))
  GROUP BY 1, 2
),
j AS (
  SELECT p.flight_id, p.cabin_id, c.name AS cabin_name,
         CASE WHEN c.name = 'First Class' THEN ac.first_class_seats WHEN c.name = 'Business' THEN ac.business_class_seats
              WHEN c.name = 'Economy' THEN ac.economy_class_seats END AS cabin_seats,
         p.seated
  FROM per_cabin p JOIN flight f ON f.id = p.flight_id JOIN aircraft ac ON ac.id = f.aircraft_id
  JOIN cabin_class c ON c.id = p.cabin_id
)
SELECT flight_id, cabin_id, cabin_name, cabin_seats, CAST(seated AS BIGINT) AS seated_travellers,
       CASE WHEN cabin_seats > 0 THEN seated::DOUBLE / cabin_seats END AS load_factor,
       seated > cabin_seats AS overbooked
FROM j
